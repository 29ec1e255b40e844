"""Test the ONNX model and video codec adapters using a stub model and a mock codec."""

import sys
from contextlib import nullcontext
from types import SimpleNamespace

import numpy as np
import pytest

from sightmill.imaging.decoders import FFMPEG, read_until_corrupt
from sightmill.models.onnx import OnnxDetector
from sightmill.operators.boxes import explode_boxes
from sightmill.operators.frames import extract_media_frames
from sightmill.operators.inference import detect_objects
from sightmill.schemas import MEDIA_FILES_SCHEMA
from tests import pictures
from tests.support import table, collect_tuples


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_protobuf_message(*fields):
    """Encode (field number, integer or bytes) pairs as a protobuf message."""
    return b"".join(
        (
            encode_varint(8 * field_number) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
        )
        for field_number, value in fields
    )


def build_constant_model(side, candidates):
    """Build a serialized ONNX model that takes a square image and always returns ``candidates``."""

    def encode_float_tensor_info(name, shape):
        dimensions = encode_protobuf_message(
            *((1, encode_protobuf_message((1, size))) for size in shape)
        )
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, 1), (2, dimensions)))
                ),
            ),
        )

    output = np.array(candidates, np.float32).T[None]
    initializer = encode_protobuf_message(
        *((1, size) for size in output.shape),
        (2, 1),
        (8, b"values"),
        (9, output.tobytes()),
    )
    graph = encode_protobuf_message(
        (1, encode_protobuf_message((1, b"values"), (2, b"output"), (4, b"Identity"))),
        (2, b"constant"),
        (5, initializer),
        (11, encode_float_tensor_info(b"picture", (1, 3, side, side))),
        (12, encode_float_tensor_info(b"output", output.shape)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


def test_onnx_detector_applies_nms_and_returns_frame_coordinates(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    suppressed = (9, 16, 8, 8, 0.5, 0)
    best = (8, 16, 8, 8, 0.875, 0)
    other_class = (8, 16, 8, 8, 0.125, 0.75)
    below_threshold = (20, 16, 4, 4, 0.125, 0)
    out_of_bounds = (30, 8, 8, 8, 0, 0.25)
    (tmp_path / "model.onnx").write_bytes(
        build_constant_model(
            32, [suppressed, best, other_class, below_threshold, out_of_bounds]
        )
    )
    files_df = table(
        spark,
        MEDIA_FILES_SCHEMA,
        [("wide.png", "image", None, pictures.write_png(pictures.make_scene(64, 32)))],
    )

    detections_df = detect_objects(
        extract_media_frames(files_df),
        ["file_path"],
        OnnxDetector(str(tmp_path / "model.onnx")),
    )

    expected = [
        (8, 8, 24, 24, 0.875, 0),
        (8, 8, 24, 24, 0.75, 1),
        (52, 0, 64, 8, 0.25, 1),
    ]
    assert collect_tuples(explode_boxes(detections_df).select("box.*")) == expected


def test_codec_error_stops_decoding_and_keeps_earlier_frames(monkeypatch):
    class CodecError(Exception):
        pass

    def decode(video):
        yield SimpleNamespace(to_ndarray=lambda format: f"a {format} frame")
        raise CodecError

    mock_av = SimpleNamespace(
        open=lambda _: nullcontext(SimpleNamespace(decode=decode)),
        FFmpegError=CodecError,
    )
    monkeypatch.setitem(sys.modules, "av", mock_av)
    assert list(read_until_corrupt(FFMPEG.frames, b"video")) == ["a bgr24 frame"]

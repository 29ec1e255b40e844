"""Decoders that convert media file bytes into frames."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np

from sightmill.imaging import png

Item = TypeVar("Item")


class Decoder(NamedTuple):
    """A caller-supplied codec. Its functions raise ValueError on unreadable data.

    ``frames`` yields a file's frames as height x width x 3 uint8 arrays in BGR order.

    ``split`` is for formats with independently encoded frames, such as Motion JPEG. It splits a video into one
    encoded image per frame, so that a long video can be distributed across tasks. Without it, each video is
    processed by a single task. It need not decode: if ``frames`` later rejects an image, the video is also
    truncated at that frame.
    """

    frames: Callable[[bytes], Iterable[np.ndarray]]
    split: Callable[[bytes], Iterable[bytes]] | None = None


PNG = Decoder(frames=lambda data: [png.decode(data)], split=png.split)
"""Images are PNG files, and a video is its frames as PNG files laid end to end."""


def _decode_bitmap(data: bytes) -> Iterator[np.ndarray]:
    shape, _, pixels = data.partition(b"\n")
    frame = np.frombuffer(pixels, np.uint8).reshape(
        [int(size) for size in shape.split()]
    )
    yield frame.repeat(3, axis=2) if frame.shape[2] == 1 else frame[:, :, :3]


BITMAP = Decoder(frames=_decode_bitmap)
"""For pictures that the JVM has decoded already: a line with height, width and channels, then the pixels."""


def _decode_with_ffmpeg(data: bytes) -> Iterator[np.ndarray]:
    import av

    try:
        with av.open(io.BytesIO(data)) as container:
            for frame in container.decode(video=0):
                yield frame.to_ndarray(format="bgr24")
    except (av.FFmpegError, IndexError) as error:
        raise ValueError("The file is damaged or has no video stream") from error


FFMPEG = Decoder(frames=_decode_with_ffmpeg)
"""For MP4, AVI and whatever else FFmpeg reads. Executors need the ``av`` package."""


def read_until_corrupt(
    read_fn: Callable[[bytes], Iterable[Item]], data: bytes | None
) -> Iterator[Item]:
    """Yield a decoder's items until it hits corrupt data. Errors other than ValueError still fail the task."""
    try:
        yield from read_fn(data) if data else ()
    except ValueError:
        return

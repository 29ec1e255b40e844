"""Draw a labelled bounding box on a frame."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from sightmill.imaging.pixels import crop

TEXT_COLOR = (255, 255, 255)

# A 3 x 5 bitmap font. Each octal digit encodes one row of a glyph, top to bottom.
_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789.- ?"
_GLYPH_ROWS = """
    25755 65656 34443 65556 74647 74644 34553 55755 72227 11152 55655 44447 57755
    65555 25552 65644 25573 65655 34216 72222 55557 55552 55775 55255 55222 71247
    75557 26227 61247 61216 55711 74616 34757 71222 75757 75716 00002 00700 00000 61202
"""
_GLYPHS = {
    character: np.array(
        [[int(row) & bit for bit in (4, 2, 1, 0)] for row in rows], bool
    )
    for character, rows in zip(_CHARACTERS, _GLYPH_ROWS.split(), strict=True)
}


def _render_text(text: str, scale: int) -> np.ndarray:
    mask = np.zeros((7, 1 + 4 * len(text)), bool)
    for index, character in enumerate(text):
        mask[1:6, 1 + 4 * index : 5 + 4 * index] = _GLYPHS.get(
            character.lower(), _GLYPHS["?"]
        )
    return mask.repeat(scale, axis=0).repeat(scale, axis=1)


def draw_box(
    frame: np.ndarray, corners: Sequence[int], color: Sequence[int], label: str
) -> None:
    """Draw a box outline with its label above it, in place. Both scale with the frame and are clamped to it."""
    height, width, _ = frame.shape
    scale = max(1, height // 160)
    color = np.clip(color, 0, 255)
    roi = crop(frame, *corners)
    roi[:scale] = roi[-scale:] = roi[:, :scale] = roi[:, -scale:] = color

    text_mask = _render_text(label, scale)[:height, :width]
    top = min(max(corners[1] - text_mask.shape[0], 0), height - text_mask.shape[0])
    left = min(max(corners[0], 0), width - text_mask.shape[1])
    label_roi = frame[top : top + text_mask.shape[0], left : left + text_mask.shape[1]]
    label_roi[:] = color
    label_roi[text_mask] = TEXT_COLOR

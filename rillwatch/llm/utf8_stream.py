"""Incremental UTF-8 decoding of chunks that may end in the middle of a character."""

# Well-formed multi-byte sequences from the Unicode standard: the lead byte range, followed by the
# valid range for each continuation byte.
CONTINUATION_BYTES = range(0x80, 0xC0)
VALID_SEQUENCES = (
    (range(0xC2, 0xE0), CONTINUATION_BYTES),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), CONTINUATION_BYTES),
    (range(0xE1, 0xED), CONTINUATION_BYTES, CONTINUATION_BYTES),
    (range(0xED, 0xEE), range(0x80, 0xA0), CONTINUATION_BYTES),
    (range(0xEE, 0xF0), CONTINUATION_BYTES, CONTINUATION_BYTES),
    (range(0xF0, 0xF1), range(0x90, 0xC0), CONTINUATION_BYTES, CONTINUATION_BYTES),
    (range(0xF1, 0xF4), CONTINUATION_BYTES, CONTINUATION_BYTES, CONTINUATION_BYTES),
    (range(0xF4, 0xF5), range(0x80, 0x90), CONTINUATION_BYTES, CONTINUATION_BYTES),
)
CONTINUATIONS_BY_LEAD_BYTE = {
    byte: tuple(continuations)
    for lead_bytes, *continuations in VALID_SEQUENCES
    for byte in lead_bytes
}
MAX_PENDING_BYTES = 3


class Utf8Stream:
    """An incremental decoder that tracks the byte ranges needed to complete the current character.

    Regardless of chunk boundaries, the output matches decoding all the bytes at once, with each
    ill-formed subsequence replaced by U+FFFD.
    """

    def __init__(self):
        self._expected: tuple[range, ...] = ()
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data``, buffering any incomplete trailing bytes."""
        pending = self._held + data
        if len(data) > MAX_PENDING_BYTES:
            # UTF-8 is self-synchronising, so the state depends only on the trailing bytes.
            self._expected, self._held = (), b""
        for byte in data[-MAX_PENDING_BYTES:]:
            self._step(byte)
        return pending[: len(pending) - len(self._held)].decode(errors="replace")

    def finish(self) -> str:
        """End the stream. Return U+FFFD if it ends mid-character, otherwise an empty string."""
        replacement = "�" if self._held else ""
        self._expected, self._held = (), b""
        return replacement

    def _step(self, byte: int) -> None:
        if self._expected and byte in self._expected[0]:
            self._expected, buffered = self._expected[1:], self._held
        else:
            self._expected, buffered = CONTINUATIONS_BY_LEAD_BYTE.get(byte, ()), b""
        self._held = buffered + bytes([byte]) if self._expected else b""

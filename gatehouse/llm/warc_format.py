"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import gzip
from collections.abc import Iterable, Iterator

BLANK_LINE = b"\r\n\r\n"

Fields = dict[str, str]


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload for `Transfer-Encoding: chunked`."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0"
        + BLANK_LINE
    )


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, or return None if it is malformed. Chunk extensions and trailers are ignored."""
    chunks, offset = [], 0
    while (line_end := body.find(b"\r\n", offset)) >= 0:
        size_hex = body[offset:line_end].partition(b";")[0].strip()
        if not size_hex or size_hex.strip(b"0123456789abcdefABCDEF"):
            return None
        start = line_end + 2
        end = line_end + 2 + int(size_hex, 16)
        if start == end:
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            return None
        chunks.append(body[start:end])
        offset = end + 2
    return None


def http_payload(message: bytes) -> bytes | None:
    """Return the body of an HTTP message with any chunked encoding removed, or None if the message is malformed."""
    header, blank_line, body = message.partition(BLANK_LINE)
    if not blank_line:
        return None
    return (
        decode_chunked(body)
        if _parse_header_fields(header)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
        else body
    )


def segment_record(
    fields: Fields, block: bytes, segment_bytes: int
) -> Iterator[tuple[Fields, bytes]]:
    """Yield the record unchanged, or as a first segment plus continuations if its block exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield fields, block
        return
    yield fields | {"WARC-Segment-Number": "1"}, block[:segment_bytes]
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id.removesuffix('>')}:segment:{segment_number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": str(segment_number),
        }
        if start + segment_bytes >= len(block):
            continuation["WARC-Segment-Total-Length"] = str(len(block))
        yield continuation, block[start : start + segment_bytes]


def gzip_member(fields: Fields, block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member so that other tools can seek to it."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE,
        compresslevel=1,
        mtime=0,
    )


def records(chunks: Iterable[bytes]) -> Iterator[tuple[Fields, bytes, str | None]]:
    """Parse a byte stream and yield (fields, block, error) for each record. Field names are lowercased.

    Invalid data is reported as a single error and skipped up to the start of the next record.
    """
    stream = _ByteStreamReader(chunks)
    while True:
        if stream.skip_to(b"WARC/1."):
            yield {}, b"", "not a record"
        header = stream.read_through(BLANK_LINE)
        if not header:
            return
        fields = _parse_header_fields(header)
        length = fields.get("content-length", "")
        if length.isascii() and length.isdigit():
            block = stream.read(int(length))
            yield fields, block, (
                None if len(block) == int(length) else "truncated record"
            )
        else:
            yield fields, b"", "no content length"


def _parse_header_fields(header: bytes) -> Fields:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    split_lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip()
        for name, colon, value in split_lines
        if colon
    }


class _ByteStreamReader:
    """A buffered reader over an iterable of byte chunks that loads chunks only as needed."""

    def __init__(self, chunks: Iterable[bytes]):
        self.pieces = iter(chunks)
        self.buffer = bytearray()

    def read(self, size: int) -> bytes:
        while len(self.buffer) < size and self._fill():
            pass
        data = bytes(self.buffer[:size])
        del self.buffer[:size]
        return data

    def read_through(self, delimiter: bytes) -> bytes:
        while (offset := self.buffer.find(delimiter)) < 0 and self._fill():
            pass
        return self.read(len(self.buffer) if offset < 0 else offset + len(delimiter))

    def skip_to(self, delimiter: bytes) -> bool:
        """Discard the bytes before `delimiter` and return whether any of them were non-whitespace."""
        skipped_content = False
        while (offset := self.buffer.find(delimiter)) < 0:
            skipped_content |= bool(
                self.read(max(len(self.buffer) - len(delimiter), 0)).strip()
            )
            if not self._fill():
                offset = len(self.buffer)
                break
        return bool(self.read(offset).strip()) or skipped_content

    def _fill(self) -> bool:
        chunk = next(self.pieces, None)
        self.buffer += chunk or b""
        return chunk is not None

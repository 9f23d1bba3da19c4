"""Serialize and parse WARC 1.1 records (ISO 28500) and the chunked HTTP responses they contain (RFC 9112)."""

import re
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1

BLANK_LINE = b"\r\n\r\n"
RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_FOLD = re.compile(r"\r\n[ \t]+")
_BASE32_SHA1 = re.compile("sha1:[A-Z2-7]{32}")


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32."""
    return b32encode(sha1(data).digest()).decode()


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, ignoring chunk extensions and trailers. Return None if the framing is malformed."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        if body[offset : offset + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : offset])
        offset += 2
    return None


def _is_digest_mismatch(expected: str | None, actual: str) -> bool:
    """Return whether a digest field differs from the actual digest. Only base32 SHA-1 digests are checked."""
    return bool(_BASE32_SHA1.fullmatch(expected or "")) and expected != f"sha1:{actual}"


def extract_verified_payload(
    fields: Mapping[str, str], block: bytes
) -> tuple[bytes, str, None] | tuple[None, None, str]:
    """Extract and verify a complete record's payload, stripping any HTTP header and chunked encoding.

    Returns ``(payload, digest, None)`` on success and ``(None, None, error)`` on failure.
    """
    payload = block
    if fields.get("content-type", "").lower().startswith("application/http"):
        header, _, payload = block.partition(BLANK_LINE)
        if (
            parse_fields(header)
            .get("transfer-encoding", "")
            .lower()
            .endswith("chunked")
        ):
            payload = decode_chunks(payload)
    if payload is None:
        return None, None, "broken chunks"
    if _is_digest_mismatch(
        fields.get("warc-payload-digest"), actual_digest := digest(payload)
    ):
        return None, None, "wrong payload digest"
    return payload, actual_digest, None


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header into a dict keyed by lowercase name."""
    lines = (
        line.partition(":")
        for line in _FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip(" \t") for name, _, value in lines}


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest to the header."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(
    fragments: Iterator[bytes],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Yield ``(fields, block, error)`` for each record, given the fragments of a file split on blank lines.

    Blocks are delimited by ``Content-Length``, so they may contain blank lines or even entire records.
    """
    for fragment in fragments:
        header = fragment.lstrip(b"\r\n")
        if not header:
            continue
        fields = parse_fields(header) if header.startswith(b"WARC/") else {}
        if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
            yield fields, header, "not a record"
            continue
        length = int(fields["content-length"])
        buffer = bytearray()
        while (
            len(buffer) < length
            and (next_fragment := next(fragments, None)) is not None
        ):
            buffer += next_fragment + BLANK_LINE
        block, error = bytes(buffer[:length]), None
        if len(block) < length or buffer[length:].strip(b"\r\n"):
            error = "wrong record length"
        elif _is_digest_mismatch(fields.get("warc-block-digest"), digest(block)):
            error = "wrong block digest"
        yield fields, block, error

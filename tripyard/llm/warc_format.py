"""Stream WARC 1.1 records (ISO 28500) in chunks to avoid buffering entire records in memory."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 31
_RECORD_END = b"\r\n\r\n"
_LINE_BYTES = 1 << 16


class Chunk(NamedTuple):
    """A chunk of a record's payload. ``payload_bytes`` and ``payload_digest`` are cumulative, so on
    the ``last`` chunk they cover the entire payload."""

    headers: dict[str, str]
    chunk_number: int
    data: bytes
    payload_bytes: int
    payload_digest: str
    last: bool


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def compress_record(
    headers: dict[str, object], block: Iterable[bytes]
) -> Iterator[bytes]:
    """Compress a record as a separate gzip member, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_FORMAT)
    yield compressor.compress(f"WARC/1.1\r\n{lines}\r\n".encode())
    yield from map(compressor.compress, block)
    yield compressor.compress(_RECORD_END) + compressor.flush()


def read_chunks(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield payload chunks from a plain or gzipped archive, at least one per record.

    Header names are lowercased. For HTTP messages, the payload is the body after the headers.
    """
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline(_LINE_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_payload(stream, _read_headers(stream), chunk_bytes)
        elif line.strip():
            raise ValueError(
                f"A record should begin where the archive has {line[:40]!r}."
            )


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A record has no Content-Length.")
    return headers


def _read_payload(
    stream: io.BufferedIOBase, headers: dict[str, str], chunk_bytes: int
) -> Iterator[Chunk]:
    remaining = int(headers["content-length"])
    in_http_headers = headers.get("content-type", "").startswith("application/http")
    while in_http_headers:
        line = stream.readline(min(remaining, _LINE_BYTES))
        remaining = remaining - len(line)
        in_http_headers = bool(line.strip())

    hasher, size = hashlib.sha1(), 0
    for chunk_number in count():
        data = stream.read(min(remaining, chunk_bytes))
        if remaining and not data:
            raise EOFError("The archive ends inside a record.")
        hasher.update(data)
        remaining = remaining - len(data)
        size = size + len(data)
        yield Chunk(
            headers,
            chunk_number,
            data,
            size,
            base32(hasher.digest()),
            last=not remaining,
        )
        if not remaining:
            return

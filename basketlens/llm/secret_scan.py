"""Secrets in texts, also below layers of URL, Unicode, base64 and compressed encoding.

Every text starts a worklist of layers. A layer is scanned for secrets, then decoded
into new layers: one with all its URL escapes replaced, one with all its Unicode escapes
replaced, and one for each base64 stretch, also if that is wrapped over several lines.
They join the worklist with a map back to the characters of the original text. A layer whose content was seen before in
the same text is not opened again, so the work ends at a fixpoint.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from basketlens.llm.storage import documents

# Kinds in the order in which equal starts are listed: pattern, group that must be
# long enough, least length. Runs shorter than that never overlap a longer one of the
# same kind, so the last two patterns ask for the length themselves.
KINDS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
_ORDER = {kind: at for at, kind in enumerate(KINDS)}

#: Decompressed data is scanned in blocks of about this size.
BLOCK_BYTES = 1 << 22
# The last place where data can be divided: before a byte that stands in no secret and in
# no encoded stretch, or between two NULs.
_GAP = re.compile(rb"""(?s:.*)(?:[^\0A-Za-z0-9+/_.=:\-"'\x20\r\n\t%\\{}&#;]|\0(?=\0))""")
_UTF16 = re.compile(rb"(?:[\t\n\r\x20-~]\0){8,}")

# An escape whose own lead is escaped, any number of times, is decoded to its end at once:
# layer by layer, the time would grow with the square of its length.
_URL = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
_NESTED_URL = re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})")
_UNICODE = re.compile(
    r"\\(?:u005[cC]|x5[cC])*(?:u\{([0-9A-Fa-f]{1,6})\}|u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))"
    r"|&(?:#38;|#x26;)*(?:#x([0-9A-Fa-f]{1,6});|#([0-9]{1,7});)"
)
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2}|={1,2})")

Origin = Callable[[int], int]
Layer = tuple[str, tuple[Origin, ...] | None, int, int]


def _spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, least) in KINDS.items():
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield kind, match.start(), match.end()


def _substituted(text: str, part: re.Pattern, decode: Callable[[re.Match], str]) -> tuple[str, Origin]:
    """The text with its encoded parts decoded, and where each character came from."""
    out, starts, pieces, at, size = [], [], [], 0, 0
    for found in part.finditer(text):
        plain = decode(found)
        starts += [size, size + found.start() - at]
        pieces += [(at, 1, 1), (found.start(), found.end() - found.start(), len(plain))]
        out += [text[at : found.start()], plain]
        size, at = starts[-1] + len(plain), found.end()
    starts.append(size)
    pieces.append((at, 1, 1))

    def origin(i: int) -> int:
        piece = bisect_right(starts, i) - 1
        begin, width, length = pieces[piece]
        return begin + (i - starts[piece]) * width // length

    return "".join([*out, text[at:]]), origin


def _base64_stretches(text: str) -> Iterator[tuple[str, int, int]]:
    """Encoded stretches without their line breaks, and where they are: each line, and lines that one wrapped stretch can have."""
    inner = 0
    for match in _BASE64.finditer(text):
        yield match[0], match.start(), match.end()
        if match.start() < inner:
            continue
        # All lines of a wrapped stretch but the last are equally long.
        lines, end = [match[0]], match.end()
        while len(lines[-1]) == len(lines[0]) and lines[-1][-1] != "=":
            line = _NEXT_LINE.match(text, end)
            if not line or len(line[1]) > len(lines[0]):
                break
            lines.append(line[1])
            end = line.end()
            if len(line[1]) == len(lines[0]):
                inner = end
        if len(lines) > 1:
            yield "".join(lines), match.start(), end


def _url(found: re.Match) -> str:
    return unquote_to_bytes(_NESTED_URL.sub("%", found[0])).decode("utf-8", "replace")


def _code_point(found: re.Match) -> str:
    digits = next(x for x in found.groups() if x)
    value = int(digits, 10 if found[5] else 16)
    return chr(value) if value < 0x110000 and not 0xD800 <= value < 0xE000 else found[0]


def _compressed(data: bytes) -> bool:
    """True if the data starts like gzip or zlib."""
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2], "big") % 31 == 0


def _inflated(chunks: Iterator[bytes], damaged: list[bool]) -> Iterator[bytes]:
    """Decompressed gzip or zlib data in blocks, all members of it; ``damaged`` grows if it breaks off."""
    stream, begun = zlib.decompressobj(47), False
    for chunk in chunks:
        while True:
            try:
                plain = stream.decompress(chunk, BLOCK_BYTES)
            except zlib.error:
                damaged += [True] * begun
                return
            if plain:
                begun = True
                yield plain
            if stream.eof:
                chunk = stream.unused_data
                if not _compressed(chunk):
                    yield chunk
                    yield from chunks
                    return
                stream = zlib.decompressobj(47)
            else:
                chunk = stream.unconsumed_tail
                if not chunk and len(plain) < BLOCK_BYTES:
                    break
    damaged += [True] * begun


def _unpacked(data: bytes, damaged: list[bool]) -> Iterator[bytes]:
    """The data in blocks, decompressed as often as it is compressed."""
    chunks, heads = iter([data]), set()
    while True:
        head, more = next(chunks, b""), next(chunks, b"")
        chunks = itertools.chain([head, more], chunks) if more else iter([head])
        key = hashlib.sha256(head).digest()
        if not _compressed(head) or key in heads:  # some archives hold themselves
            yield from chunks
            return
        heads.add(key)
        if head[:1] == b"\x78":  # also the start of some plain texts
            yield head
        chunks = _inflated(chunks, damaged)


def _texts_of(encoded: str, damaged: list[bool]) -> Iterator[str]:
    """All that is below base64 and any compression, as texts; bytes that are no text are replaced."""
    body = encoded.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[: len(body) - (len(body) % 4 == 1)]
    held = b""
    for block in itertools.chain(_unpacked(base64.b64decode(body + "=" * (-len(body) % 4)), damaged), [None]):
        held += block or b""
        end = len(held)
        if block is not None:
            gap = _GAP.match(held) if end >= BLOCK_BYTES else None
            end = gap.end() - (held[gap.end() - 1] != 0) if gap else 0
        if end:
            part, held = held[:end], held[end:]
            yield part.decode("utf-8", "replace")
            for at in {found.start() % 2 for found in _UTF16.finditer(part)}:
                yield part[at:].decode("utf-16-le", "replace")
                yield part[1 - at :].decode("utf-16-be", "replace")


def find_secrets(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]], int]:
    """Secrets written plainly, all secrets, and the number of layers read in part.

    Spans are (kind, start, end) in code points of the text, end exclusive. A secret
    found below an encoding spans the encoded characters it came from; below base64
    that is the whole encoded stretch. Every layer is read whole; only compressed data
    that is damaged or breaks off can't be, and is counted.
    """
    text = text or ""
    base = sorted(set(_spans(text)), key=lambda s: (s[1], _ORDER[s[0]], s[2]))
    found, damaged = set(base), []
    # A layer's characters map to the text through a function for each decoding, or, below
    # base64, all to one span.
    seen = {hashlib.sha256(text.encode("utf-8", "replace")).digest()}

    def place(layer: Layer, a: int, b: int) -> tuple[int, int]:
        _, origin, start, end = layer
        if origin is None:
            return start, end
        first, last, beyond = a, b - 1, b
        for step in origin:
            first, last, beyond = step(first), step(last), step(beyond)
        return first, max(beyond, last + 1)

    def below(layer: Layer) -> Iterator[Layer]:
        """The layers encoded in a layer, one at a time, so that only one block of a large one is held."""
        outer, origin, start, end = layer
        for marker, part, decode in (("%", _URL, _url), (("\\", "&#"), _UNICODE, _code_point)):
            if any(m in outer for m in marker):
                plain, inner = _substituted(outer, part, decode)
                if plain != outer:
                    yield plain, None if origin is None else (inner, *origin), start, end
        for encoded, a, b in _base64_stretches(outer):
            broken: list[bool] = []
            for plain in _texts_of(encoded, broken):
                yield plain, None, *place(layer, a, b)
            damaged.extend(broken[:1])

    work = [below((text, (), 0, len(text)))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = hashlib.sha256(layer[0].encode("utf-8", "replace") + b"%d:%d" % layer[2:]).digest()
        if key not in seen:
            seen.add(key)
            found.update((kind, *place(layer, a, b)) for kind, a, b in _spans(layer[0]))
            work.append(below(layer))
    return base, sorted(found, key=lambda s: (s[1], _ORDER[s[0]], s[2])), len(damaged)


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            base, spans, unread = find_secrets(text)
            counts = [sum(kind == k for kind, _, _ in base) for k in KINDS]
            rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans), unread))
        found = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "unread_layers"])
        yield found.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())[["doc_id", *found.columns]]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Scan every whole text; one row per input row.

    Returns doc_id, the number of plainly written secrets of each kind (n_assign,
    n_access, n_hex), base_sha256 (SHA-256 of the list of these spans), spans (the list
    of all spans, also those found below encodings, as ``kind:start:end``, comma-joined)
    and unread_layers. A null text counts as empty; repeated rows each give a row; other
    columns are not read. There is no shuffle: each text is scanned where it is read.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInPandas(
        _scan,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, unread_layers long",
    )


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents table."""
    return scan_secrets(documents(spark, data_dir))

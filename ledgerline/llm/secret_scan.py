"""Secrets in texts: known forms, and private keys and strings near sensitive words that nothing around them explains.

Zstandard compresses each candidate with a dictionary of common identifiers and of the text around
it. The bytes it adds show how much of it is new. Names and words that the code repeats add few
bytes, and random keys add almost their whole length. Other copies of the candidate don't explain it,
so they are left out of the dictionary. URLs, paths and slugs are long, too, so the parts between their
separators that look like words or short numbers don't count as new.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.llm.texts import per_text, with_text

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 6, 20, 24

#: Words that a secret may follow, at most so many characters later.
SENSITIVE = ("key", "secret", "token", "passw", "pwd", "auth", "credential", "bearer", "private", "signature")
GAP = 40
_SENSITIVE = re.compile("|".join(SENSITIVE), re.ASCII | re.IGNORECASE)
#: A long string with a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}", re.ASCII)
#: What stands between the BEGIN and END lines of a private key, or the full lines of a key that is cut off.
PRIVATE_KEY = re.compile(
    r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----(?:\s|\\[nr])*"
    r"((?:(?!-----).)*+(?=-----END )|[A-Za-z0-9+/=]{40,}(?:(?:\s|\\[nr])+[A-Za-z0-9+/=]{40,})*(?:\s+[A-Za-z0-9+/=]+\Z)?)",
    re.ASCII | re.DOTALL,
)
#: Identifiers that are common in code and settings.
IDENTIFIERS = (
    "access_key secret_key private_key public_key api_key client_id client_secret session_token refresh_token "
    "authorization authentication credentials password username configuration environment application "
    "development production staging localhost example default version response request connection database "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ https://www. .com .json sha256 base64 uuid"
)
#: Characters of text on either side in the dictionary.
AROUND = 256
#: The least share of new bytes of a secret, and the number that is enough whatever the share for strings of
#: few different characters, such as hexadecimal keys, which are packed to about half.
NOVEL_SHARE, NOVEL_BYTES, FEW_CHARACTERS = 0.7, 48, 22
#: Words, also joined as in ``camelCase``, and numbers of at most four digits; and the fewest characters of
#: other parts that a secret has.
_WORDLIKE, MIN_OTHER = re.compile(r"(?:[A-Z]?[a-z]{2,}|[A-Z]{2,}|(?<![0-9])[0-9]{1,4}(?![0-9]))*"), 16
_PARTS = re.compile("[/_=+-]")

_HEX_RUNS = bytes(104 if chr(c) in "0123456789abcdef" else 32 for c in range(256))


class Finding(NamedTuple):
    """A secret's span, and within it the span of the secret value alone; in code points, end exclusive."""

    start: int
    kind: int
    end: int
    value_start: int
    value_end: int


def new_bytes(candidate: str, before: str, after: str) -> int:
    """Compressed bytes that ``candidate`` adds to its surroundings."""
    known = zstandard.ZstdCompressionDict(
        f"{IDENTIFIERS}\n{after}\n{before}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    packer = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)
    return len(packer.compress(candidate.encode())) - len(packer.compress(b""))


def unlike_words(candidate: str) -> str:
    """The parts of a candidate that are neither words nor short numbers, in a row."""
    return "".join([p for p in _PARTS.split(candidate) if not _WORDLIKE.fullmatch(p)])


def is_novel(text: str, start: int, end: int, whole: bool = False) -> bool:
    """Whether the text around a candidate, without other copies of it, leaves it unexplained.

    Only its parts unlike words are judged, or the ``whole`` of it.
    """
    candidate, reach = text[start:end], AROUND + end - start  # a copy cut off at the edge lies outside AROUND
    blank = " " * len(candidate)
    before = text[max(0, start - reach) : start].replace(candidate, blank)[-AROUND:]
    after = text[end : end + reach].replace(candidate, blank)[:AROUND]
    judged = candidate if whole else unlike_words(candidate)
    if len(judged) < MIN_OTHER:
        return False
    new = new_bytes(judged, before, after)
    few = whole or len(set(judged)) <= FEW_CHARACTERS
    return few and new >= NOVEL_BYTES or new >= NOVEL_SHARE * len(judged.encode())


def is_sensitive(text: str, start: int) -> bool:
    """Whether a sensitive word ends at most ``GAP`` characters before ``start``, in the same line or not."""
    first = max(0, start - GAP - max(map(len, SENSITIVE)))
    return any(m.end() >= start - GAP for m in _SENSITIVE.finditer(text, first, start))


def find_novel(text: str) -> list[tuple[int, int]]:
    """Spans of private keys and of strings after sensitive words that are novel, and of all copies of such strings."""
    keys = []
    for m in PRIVATE_KEY.finditer(text):
        start, end = m.start(1), m.start(1) + len(m[1].rstrip())
        if CANDIDATE.search(text, start, end) and is_novel(text, start, end, whole=True):
            keys.append((start, end))
    strings, secret, at = [], set(), 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(keys) and keys[at][1] <= start:
            at += 1
        if at < len(keys) and keys[at][0] < end:
            continue  # part of a private key
        strings.append((start, end))
        if m[0] not in secret and is_sensitive(text, start) and is_novel(text, start, end):
            secret.add(m[0])
    return keys + [(start, end) for start, end in strings if text[start:end] in secret]


def find_secrets(text: str | None) -> list[Finding]:
    """All findings in a text, by start and then by kind."""
    if not text:
        return []
    found = []
    raw = text.encode()
    lowered = raw.lower()
    if any(word in lowered for word in (b"passw", b"secret", b"token", b"api")):
        found += [
            Finding(m.start(), 0, m.end(), *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGN
        ]
    if b"AKIA" in raw:
        found += [Finding(m.start(), 1, m.end(), *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if b"h" * MIN_HEX in raw.translate(_HEX_RUNS):
        found += [Finding(m.start(), 2, m.end(), *m.span()) for m in HEX.finditer(text) if len(m[0]) >= MIN_HEX]
    if any(word.encode() in lowered for word in SENSITIVE):
        found += [Finding(start, 3, end, start, end) for start, end in find_novel(text)]
    return sorted(found)


def written(findings: list[Finding]) -> str:
    """Findings as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[f.kind]}:{f.start}:{f.end}" for f in findings)


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every secret value replaced by ``mark``; values that overlap get one mark."""
    findings = find_secrets(text)
    if not findings:
        return text
    parts, at = [], 0
    spans = sorted((f.value_start, f.value_end) for f in findings)
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text.

    Returns ``id_col, n_assign, n_access, n_hex, n_novel, base_sha256, spans``, one row per row of
    ``docs``. ``base_sha256`` is the digest of the spans of the first three kinds. A null text counts
    as empty. Repeated rows and null ids stay; an empty table gives an empty result; other columns
    are ignored.
    """

    def of_text(text: str | None) -> tuple:
        found = find_secrets(text)
        counts = [sum(f.kind == k for f in found) for k in range(len(KINDS))]
        base = written([f for f in found if f.kind < 3])
        return *counts, hashlib.sha256(base.encode()).hexdigest(), written(found)

    fields = StructType(
        [StructField(f"n_{kind}", LongType()) for kind in KINDS]
        + [StructField(c, StringType()) for c in ("base_sha256", "spans")]
    )
    return per_text(docs, [id_col], text_col, lambda: of_text, fields)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secret values in its texts replaced by a mark; all rows and columns stay."""
    return with_text(docs, text_col, lambda: redact)

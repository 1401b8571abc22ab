"""Secret scan: known forms of credentials, and strings that look new where secrets are kept.

Three written forms are always reported: a value assigned to a name such as ``token``, an access
key, and a long run of hexadecimal digits.

Other secrets have no fixed form, but they are random, and random strings do not compress.  Every
long unbroken string that follows a word such as ``authorization`` or ``credential`` closely is a
candidate.  A zstandard compressor is primed with usual identifiers and with the text around the
candidate, which is measured by the bytes that it adds to them.  Names, addresses and repeated
phrases add few; a secret adds a byte for each character.  The candidate itself is taken out of the text around it, so a secret written twice is
still new.

Texts are read whole.  Results: a missing text counts as empty and has no spans.  Places count
characters (code points), the end is exclusive.  Every row gives one row, repeated ids too.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: Words that name a secret to which a value is assigned.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ASSIGNED_LENGTH = 12
#: Parts of those words; a text without any of them needs no search.
ASSIGNED_PARTS = ["passw", "secret", "token", "api"]
#: An access key has 18 characters or more, a hexadecimal one 16.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Words near which secrets are kept.
SENSITIVE_WORDS = ["authorization", "bearer", "basic", "credential", "passphrase", "password", "passwd", "pwd", "private",
                   "signature", "secret", "session", "token", "access", "auth", "key"]
SENSITIVE = re.compile("|".join(SENSITIVE_WORDS), re.IGNORECASE | re.ASCII)
#: A candidate begins at most this many characters after such a word.
REACH = 40
SHORTEST = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~.-]{%d,}" % SHORTEST)
#: Characters on each side of a candidate that prime the compressor.
AROUND = 1000
#: Added bytes for each character from which a candidate is reported; random strings reach 1.
NOVELTY = 0.95
#: Characters measured at a time.
PIECE = 40
#: Effort of the compressor.
LEVEL = 9

#: Usual names in source code and configuration.
IDENTIFIERS = """
access account action address admin algorithm application argument array assert async attribute
authorization backend basic bearer begin boolean bucket buffer cache callback certificate channel class client
cluster column command common component config connection console const constructor container content context controller
cookie count create credential current database default define delete description development directory disable display
document domain download enable encoding endpoint environment error event example exception execute export
false field filename filter format function gateway generate github global google group handler header
hostname identifier image implements import include index instance interface internal library
localhost location manager message method module network number
object option organization output package parameter parent password pattern payload permission placeholder platform
policy prefix private process production profile project property protocol provider proxy public query random reference
register release remote repository request resource response result return schema script secret seconds server service
session settings signature source status string system template timeout token username value version
""".split()


KNOWN = " ".join([*IDENTIFIERS, string.ascii_lowercase, string.digits * 2])


def novelty(around: str, candidate: str) -> float:
    """Bytes that a string adds to what a compressor knows, for each of its characters.

    The compressor's dictionary holds the usual identifiers and the text around.  Letters are
    compared without their case, so that ``SESSION_TOKEN`` and ``sessionToken`` are known.  Long strings are
    measured in pieces too short to gain from uneven letter counts, so random ones reach 1.
    """
    known = f"{KNOWN} {around.replace(candidate, ' ').lower()}".encode("utf-8", "replace")
    primed = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    coder = zstandard.ZstdCompressor(level=LEVEL, dict_data=primed, write_content_size=False)
    data, empty = candidate.lower().encode(), len(coder.compress(b""))
    size = math.ceil(len(data) / math.ceil(len(data) / PIECE))
    return sum(len(coder.compress(data[i:i + size])) - empty for i in range(0, len(data), size)) / len(data)


def is_new(around: str, candidate: str) -> bool:
    """Whether a mix of letters and digits is new to its surroundings."""
    mixed = len(re.findall("[A-Za-z]", candidate)) >= 4 and re.search("[0-9]", candidate)
    return bool(mixed) and novelty(around, candidate) >= NOVELTY


def _names_any(text: str, names: list[str]) -> bool:
    lower = text.lower()
    return any(name in lower for name in names)


def written_forms(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all credentials in one of the known forms, kind by kind."""
    found = []
    if _names_any(text, ASSIGNED_PARTS):
        found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def new_strings(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Candidates near sensitive words that add much to their surroundings and overlap no known span."""
    found, last = [], 0
    for word in SENSITIVE.finditer(text) if _names_any(text, SENSITIVE_WORDS) else ():
        m = CANDIDATE.search(text, max(word.end(), last), word.end() + REACH + SHORTEST)
        if not m or "\n\n" in text[word.end():m.start()]:
            continue
        # The search window may have cut the string short.
        m = CANDIDATE.match(text, m.start())
        last = m.end()
        if any(a < m.end() and m.start() < b for a, b, _ in known):
            continue
        around = text[max(0, m.start() - AROUND):m.start()] + text[m.end():m.end() + AROUND]
        if is_new(around, m[0]):
            found.append((m.start(), m.end(), "novel"))
    return found


KINDS = ("assign", "access", "hex", "novel")


def joined(spans: list[tuple[int, int, str]]) -> str:
    """``kind:start:end`` of all spans, by start and then in the order of ``KINDS``."""
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            known = written_forms(text)
            counts = [sum(kind == k for _, _, k in known) for kind in KINDS[:3]]
            rows.append((*counts, hashlib.sha256(joined(known).encode()).hexdigest(),
                         joined(known + new_strings(text, known))))
        columns = list(zip(*rows)) if rows else [[]] * 5
        types = [pa.int64()] * 3 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)],
                                         ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in ``docs(doc_id, text)``, with counts and a digest of those in a known form."""
    return docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")

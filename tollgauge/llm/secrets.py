"""Find secrets in texts and code: known forms by pattern, unknown ones by how little they compress.

A generated key resembles nothing around it. Each candidate near a word such as
"credential" is compressed with zstandard after its surroundings, primed with a dictionary
of common identifiers. If it adds nearly all its bytes, it is reported as ``novel``. Strings
without digits are compressed after a fixed text and held to what random letters add.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm.storage import table

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
SENSITIVE = re.compile(r"auth|bearer|credential|key|passphrase|private|pwd|secret|signature|token", re.I | re.A)
KINDS = ("assign", "access", "hex", "novel")
ASSIGNED_CHARS = 12
CONTEXT_CHARS = 48  # a sensitive word must occur so shortly before a candidate
SURROUNDING_CHARS = 400
NOVEL_SHARE = 0.7  # bytes added per character; repeated or readable strings add far less
NOVEL_SHARE_LETTERS = (0.66, 0.8)  # the same without digits, for letters of one case and of both
DIGIT = re.compile(r"[0-9]")
IDENTIFIERS = (
    "access_token account address api_key application/json apply args array assert async attribute authorization "
    "await base64 body boolean buffer bytes callback charset=utf-8 class client client_id client_secret config "
    "connection const content-type context continue cookie create_at database debug decode default delete description "
    "directory document download element encode endpoint environment error exception export extends false filename "
    "final float format function getattribute getelementbyid handler header hostname href= https://www. import include "
    "index instance integer interface isinstance iterator javascript json lambda language length library license "
    "localhost logger master message metadata method module namespace number object options output override package "
    "parameter password pathname pattern permission port private_key property protected public query range readonly "
    "reference register repository request required resource response result return schema script select self. "
    "sequence server service session setattribute settings sha256 signature source static status string struct "
    "success template timeout timestamp true tuple undefined unsigned update upload username utils validate value "
    "variable version virtual volatile warning window. workspace 0123456789 abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)
# Strings without digits are compressed after this text instead of their surroundings, whose letters vary too much
# to tell a key from a name.
PROSE = (
    "When you need to change how the service works, open the page with your settings and look for the part that "
    "describes it. Most people keep what was chosen for them, because it works quite well for everyday jobs. Give "
    "each project a short name, write down who looks after it, and check from time to time that everything is up to "
    "date. Just ask us if something is not clear; a few examples of good names follow below. "
)

SECRETS = "array<struct<start:int,rank:int,end:int,kind:string>>"


class Novelty:
    """Marginal compressed size of a string within its surroundings."""

    def __init__(self, identifiers: str):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)

    def share(self, text: str, start: int, end: int) -> float:
        around = text[max(0, start - SURROUNDING_CHARS) : start] + text[end : end + SURROUNDING_CHARS]
        value = text[start:end]
        if not DIGIT.search(value):
            around = PROSE
            value = value.lower() if value.isupper() else value  # names of constants are as readable as others
        around, value = around.encode(), value.encode()
        added = len(self.compressor.compress(around + value)) - len(self.compressor.compress(around))
        return added / len(value)

    def is_novel(self, text: str, start: int, end: int) -> bool:
        value = text[start:end]
        least = NOVEL_SHARE if DIGIT.search(value) else NOVEL_SHARE_LETTERS[not (value.isupper() or value.islower())]
        return self.share(text, start, end) >= least


def secrets_in(text: str, novelty: Novelty) -> list[tuple[int, int, int, str]]:
    """Spans ``(start, rank of kind, end, kind)`` of one text, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text)
                  if len(m[1]) >= ASSIGNED_CHARS]
    found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    if SENSITIVE.search(text):
        known = sorted((start, end) for start, _, end, _ in found)
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            while known and known[0][1] <= start:
                known.pop(0)
            covered = bool(known) and known[0][0] < end
            if (not covered and SENSITIVE.search(text, max(0, start - CONTEXT_CHARS), start)
                    and novelty.is_novel(text, start, end)):
                found.append((start, 3, end, "novel"))
    return sorted(found)


def find_secrets(docs: DataFrame, identifiers: str = IDENTIFIERS) -> DataFrame:
    """Secrets of every text of ``doc_id, text``: one row per document with an array ``secrets``.

    Spans are in code points, end exclusive. A NULL or empty text has none; rows that repeat
    an id are searched each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(identifiers)
        kind = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        for batch in batches:
            found = [
                [dict(zip(("start", "rank", "end", "kind"), span)) for span in secrets_in(text.as_py() or "", novelty)]
                for text in batch["text"]
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": pa.array(found, pa.list_(kind))})
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, secrets {SECRETS}")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts per known form, a digest of their spans, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents"))
    of_kinds = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listing = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listing(of_kinds(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
        listing(F.col("secrets")).alias("spans"),
    )

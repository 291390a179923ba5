"""Finding secrets in texts, and telling live ones from copied examples.

Patterns find assignments of passwords and tokens, access key ids and long
hexadecimal strings.  They miss keys that stand by themselves, and what looks
like such a key is often an example that tutorials and licences copy.  So the whole
corpus is asked who uses each string: its digest is counted by distinct
repositories and owners.  A string that only few owners have looks live; one that
many have is an example.  Only live strings add to what the patterns find.

The secrets themselves never leave the task that read them, only their digests do.
"""

from __future__ import annotations

import re
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from kestrel.llm.texts import map_texts
from kestrel.session import run_dir

#: What the patterns find, and keys that only the corpus can judge.
KINDS = ("assign", "access", "hex")
LONE_KEY = "key"
#: Owners that may share a live secret.
MOST_OWNERS = 2

_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{32,}")
_LONE = re.compile(rb"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}")
#: From digit to letter or back, as in random strings but seldom in names.
_TURNS = re.compile(rb"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
_UUID = re.compile(rb"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")

Found = tuple[str, int, int, bytes]


def scan(text: bytes) -> list[Found]:
    """``(kind, start, end, secret)`` by place in bytes, lone keys last."""
    found = [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    found.sort(key=lambda f: (f[1], KINDS.index(f[0])))
    lone, at, taken = [], 0, 0
    for m in _LONE.finditer(text):
        while at < len(found) and found[at][1] < m.end():
            taken, at = max(taken, found[at][2]), at + 1
        if taken <= m.start() and len(_TURNS.findall(m[0])) >= 4 and not _UUID.fullmatch(m[0]):
            lone.append((LONE_KEY, *m.span(), m[0]))
    return found + lone


def code_points(text: bytes, places: list[int]) -> dict[int, int]:
    """The number of characters before each place in bytes."""
    if text.isascii():
        return {p: p for p in places}
    counted, done, n = {}, 0, 0
    for place in sorted(places):
        n += len(text[done:place].decode())
        counted[place], done = n, place
    return counted


def _spans(text: bytes | None) -> list[dict]:
    found = scan(text or b"")
    at = code_points(text or b"", [p for _, a, b, _ in found for p in (a, b)])
    return [{"kind": kind, "start": at[a], "end": at[b], "digest": blake2b(secret, digest_size=16).digest()}
            for kind, a, b, secret in found]


def find_secrets(docs: DataFrame, keep: list[str], owner_col: str, repo_col: str, text_col: str = "text",
                 most_owners: int = MOST_OWNERS) -> DataFrame:
    """The ``keep`` columns as a struct ``doc`` with ``spans``, an array of
    ``(start, order, kind, end, n_repos, n_owners, live)`` by place.

    Places are in characters, ends exclusive; ``order`` is the kind's place in
    ``KINDS``.  A secret is ``live`` if no more than ``most_owners`` owners have it
    in any text.  Lone keys are listed only if they are live.  A null owner or
    repository counts as one of its own.  Null and empty texts have no spans, and
    repeated rows come back repeated.
    """
    spark, state = docs.sparkSession, run_dir(docs.sparkSession, "secrets")
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                       StructField("end", LongType()), StructField("digest", BinaryType())])

    def start():
        return lambda texts: [[_spans(t) for t in texts]]

    owned = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.col(owner_col).alias("owner"),
                        F.col(repo_col).alias("repo"), F.col(text_col).alias("text"))
    (map_texts(owned, "text", ["kept", "owner", "repo"], StructType([StructField("found", ArrayType(span))]), start)
     .select(F.monotonically_increasing_id().alias("row"), "doc.*", "found").write.parquet(f"{state}/found"))
    rows = spark.read.parquet(f"{state}/found")
    uses = rows.select("row", "owner", "repo", F.inline("found"))
    # One step after the other, so that a string in very many texts is counted in parts.
    (uses.groupBy("digest", "owner", "repo").agg(F.lit(1).alias("one"))
     .groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("repos"))
     .groupBy("digest").agg(F.sum("repos").alias("n_repos"), F.count(F.lit(1)).alias("n_owners"))
     .write.parquet(f"{state}/owners"))
    owners = spark.read.parquet(f"{state}/owners")

    live = F.col("n_owners") <= most_owners
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    order = F.when(order > 0, order - 1).otherwise(len(KINDS)).cast("int")
    judged = (uses.join(owners, "digest").where(live | (F.col("kind") != LONE_KEY)).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end", "n_repos",
                                                        "n_owners", live.alias("live")))).alias("spans")))
    none = F.array().cast(judged.schema["spans"].dataType)
    has = F.size("found") > 0
    return (rows.where(has).join(judged, "row", "left").select(F.col("kept").alias("doc"), F.coalesce("spans", none).alias("spans"))
            .unionByName(rows.where(~has).select(F.col("kept").alias("doc"), none.alias("spans"))))

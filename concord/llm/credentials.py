"""Find credentials in documents, and tell live ones from copied examples by who owns them.

Patterns with a telling shape (assignments to a password-like name, cloud access ids, long hex
strings) are always reported.  Other random-looking strings are only candidates: a hash of each
candidate is counted over the corpus by distinct repositories and owners.  A string that many
owners share is a published example or a checksum that everybody copies; one that stays with its
owner looks like a live credential and is reported too.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.texts import map_batches, texts
from concord.session import materialize

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

# Candidates that need the corpus to decide: private keys, web tokens, passwords inside URLs,
# tokens with an issuer's prefix, and long strings that mix letters of both cases with digits.
CANDIDATES = {
    "key": re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
    "jwt": re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    "url": re.compile(r"://[^\s/:@]{1,64}:[^\s/:@]{6,128}@"),
    "issued": re.compile(r"(?:gh[pousr]_|xox[abprs]-|sk_live_|glpat-)[A-Za-z0-9_-]{16,}"),
    "random": re.compile(r"[A-Za-z0-9+/_-]{24,}"),
}
KINDS = ["assign", "access", "hex", *CANDIDATES]
UNMISTAKABLE = [KINDS.index("key"), KINDS.index("issued")]
MANY_FILES = 10

_SPAN = "struct<start:bigint,kind:int,end:bigint,value:binary>"


def _mixed(value: str) -> bool:
    """Whether a long string has digits and letters of both cases, as random keys do."""
    return (sum(c.isdigit() for c in value) >= 3 and sum(c.isupper() for c in value) >= 3
            and sum(c.islower() for c in value) >= 3)


def telling_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of the always-reported kinds, in order of start, then kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNMENT.finditer(text)
             if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_ID.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def candidate_spans(text: str, known: list[tuple]) -> list[tuple[int, int, int, str]]:
    """Spans of the undecided kinds that overlap no telling span and no earlier kind."""
    taken, found = bytearray(len(text)), []
    for start, _, end, _ in known:
        taken[start:end] = b"\1" * (end - start)
    for kind, pattern in enumerate(CANDIDATES.values(), start=3):
        for m in pattern.finditer(text):
            if kind == len(KINDS) - 1 and not _mixed(m[0]):
                continue
            if not any(taken[m.start():m.end()]):
                found.append((m.start(), kind, m.end(), m[0]))
                taken[m.start():m.end()] = b"\1" * len(m[0])
    return sorted(found)


def _label(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def _scan(batches):
    """One row per document: its spans, with a hash in place of each value."""
    row = (TaskContext.get().partitionId() << 33) - 1
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                      ("value", pa.binary())])
    for batch in batches:
        rows, telling, open_, digests = [], [], [], []
        for text in texts(batch.column("text")):
            row += 1
            base = telling_spans(text)
            hashed = lambda found: [dict(start=a, kind=k, end=b,
                                         value=hashlib.sha256(v.encode()).digest()[:16])
                                    for a, k, b, v in found]
            rows.append(row)
            telling.append(hashed(base))
            open_.append(hashed(candidate_spans(text, base)))
            digests.append(hashlib.sha256(_label(base).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int64()), batch.column("id"), batch.column("repo"),
             batch.column("owner"), pa.array(telling, pa.list_(span)),
             pa.array(open_, pa.list_(span)), pa.array(digests, pa.string())],
            names=["row", "id", "repo", "owner", "telling", "candidates", "telling_sha256"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repo_col: str = "doc_id", owner_col: str = "source",
                 max_owners: int = 1, max_repos: int = 1) -> DataFrame:
    """Every secret of every document, one row per document.

    Returns ``id``, ``telling`` (spans that are always reported), ``live`` (private keys, issued tokens,
    and candidates whose value at most ``max_owners`` owners or at most ``max_repos`` repositories
    hold), ``n_shared`` (candidates left out because more owners and more repositories hold them), ``max_repos`` (repositories that hold the document's most copied value) and
    ``telling_sha256``.  A span has start, kind (an index into ``KINDS``), end and a hash of the
    value; offsets are code points, the end is exclusive.

    Null and empty texts have no spans.  Null owners count together as one more owner.  Repeated
    rows keep a row each.  Other columns of ``docs`` are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.col(repo_col).cast("string").alias("repo"),
                         F.col(owner_col).cast("string").alias("owner"))
    types = dict(source.dtypes)
    scanned = materialize(map_batches(
        source, _scan, f"row bigint, id {types['id']}, repo string, owner string, "
               f"telling array<{_SPAN}>, candidates array<{_SPAN}>, telling_sha256 string"), "secrets")

    held = (scanned.select("row", "repo", F.coalesce(F.concat(F.lit("="), "owner"), F.lit("")).alias("owner"),
                           F.explode(F.concat("telling", "candidates")).alias("s"))
            .select("row", "repo", "owner", F.col("s.value").alias("value"), F.col("s").alias("span")))
    # Distinct pairs are found first, so a value copied into a third of all documents is spread over the
    # tasks by its owners and repositories.  A repository of several owners counts once.
    owners = held.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repo").alias("repos"))
    candidate, kind = F.col("span.kind") >= 3, F.col("span.kind")
    shared = ~kind.isin(UNMISTAKABLE) & (F.col("owners") > max_owners) & (F.col("repos") > max_repos)
    judged = (held.join(owners, "value").groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(candidate & ~shared, F.col("span")))).alias("live"),
        F.count_if(candidate & shared).alias("n_shared"), F.max("repos").alias("max_repos")))
    return (scanned.join(judged, "row", "left")
            .select("id", "telling", F.coalesce("live", F.array().cast(f"array<{_SPAN}>")).alias("live"),
                    F.coalesce("n_shared", F.lit(0)).alias("n_shared"),
                    F.coalesce("max_repos", F.lit(0)).alias("max_repos"), "telling_sha256"))


def secret_report(spark, data_dir: str) -> DataFrame:
    """Secrets of ``documents``: counts per telling kind and all spans as text.

    A document stands for one repository file and its source for the owner.  What more than
    ``MANY_FILES`` documents of several sources hold is taken for a copied example.
    """
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), max_repos=MANY_FILES)
    of_kind = lambda k: F.size(F.filter("telling", lambda s: s["kind"] == k)).cast("long")
    names = F.array(*[F.lit(k) for k in KINDS])
    text = F.transform(F.array_sort(F.concat("telling", "live")), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    return found.select(F.col("id").alias("doc_id"), of_kind(0).alias("n_assign"),
                        of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
                        F.col("telling_sha256").alias("base_sha256"),
                        F.array_join(text, ",").alias("spans"),
                        F.size("live").cast("long").alias("n_live"), "n_shared", "max_repos")

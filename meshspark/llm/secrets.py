"""Secret scanning that learns from who shares a credential.

Documentation, templates and tutorials repeat the same made-up keys across many
owners, while a live credential stays with its owner.  The scan finds candidate
spans in every text, counts for each candidate value the distinct repositories
and owners that hold it, and tells widely copied examples from credentials that
look live.  Everything is DataFrame expressions and aggregates; no Python runs
on the executors.

Kinds of candidates, each found leftmost first and without overlaps:

- ``assign``: a value of 6 or more characters given to a name such as password,
  secret, token or api_key;
- ``access``: an access key id, ``AKIA`` and at least 16 more;
- ``hex``: 24 or more lower-case hexadecimal digits;
- ``mixed``: 32 or more characters of a key alphabet with upper-case letters,
  lower-case letters and digits.  It only counts where the corpus shows that
  one owner alone holds the value.

A null text is empty and holds nothing; rows without an owner count as one owner.
Rows that share an id, or have none, each get their own spans.  Positions are
characters, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshspark.session import run_dir

_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
_ASSIGN = _NAMES + r"""["']?\x20*[:=]\x20*["']?"""

#: Kind, what precedes the value, the value, and its least length.
KINDS = (
    ("assign", _ASSIGN, r"[A-Za-z0-9+/_.=-]+", 6),
    ("access", "", r"AKIA[A-Z0-9]{16,}", 20),
    ("hex", "", r"[0-9a-f]{24,}", 24),
    ("mixed", "", r"[A-Za-z0-9+/_-]{32,}", 32),
)
BASE_KINDS = ("assign", "access", "hex")

#: Matches gathered at a time.
BLOCK = 256


def _found(text: Column, kind: int) -> Column:
    """Matches of a kind: array of ``(start, end, kind, hash)``, in order.

    Each extracted piece runs from the end of the previous match to the end of
    the next one, so running lengths give the positions.  Appending copies an
    array; matches are therefore gathered in blocks, and the time stays in
    proportion to their number.
    """
    name, before, value, least = KINDS[kind]
    piece = rf"\G(?s:.*?)({before}{value})"
    match_type = "struct<start: int, end: int, kind: int, value: string>"

    def so_far(end: Column, found: Column) -> Column:
        return F.struct(end.alias("end"), found.alias("found"))

    def step(done: Column, pair: Column) -> Column:
        end = done["end"] + pair["length"]
        match = F.struct((end - F.char_length(pair["match"])).alias("start"), end.alias("end"),
                         F.lit(kind).alias("kind"),
                         (F.regexp_replace(pair["match"], f"^{before}", "") if before else pair["match"])
                         .alias("value"))
        return so_far(end, F.concat(done["found"], F.array(match)))

    def block_step(done: Column, block: Column) -> Column:
        return F.aggregate(block, so_far(done["end"], F.array().cast(f"array<{match_type}>")), step,
                           lambda part: so_far(part["end"], F.concat(done["found"], F.array(part["found"]))))

    def in_blocks(pairs: Column) -> Column:
        last = F.floor(F.greatest(F.size(pairs) - 1, F.lit(0)) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(pairs, i * BLOCK + 1, BLOCK))

    pairs = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, F.lit(piece), F.lit(0)), F.char_length).alias("length"),
        F.regexp_extract_all(text, F.lit(piece), F.lit(1)).alias("match"))
    # As the element of an array, the pairs are a variable: computed once, not once per block.
    blocks = F.flatten(F.transform(F.array(pairs), in_blocks))
    found = F.aggregate(blocks, so_far(F.lit(0), F.array().cast(f"array<array<{match_type}>>")), block_step,
                        lambda done: F.flatten(done["found"]))
    kept = F.filter(found, lambda m: F.char_length(m["value"]) >= least)
    if name == "mixed":
        kept = F.filter(kept, lambda m: m["value"].rlike("[A-Z]") & m["value"].rlike("[a-z]")
                        & m["value"].rlike("[0-9]"))
    hashed = F.transform(kept, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                                  m["kind"].alias("kind"), F.xxhash64(m["value"]).alias("hash")))
    return F.when(text.rlike(before + value), hashed).otherwise(
        F.array().cast("array<struct<start: int, end: int, kind: int, hash: bigint>>"))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    repo_col: str = "source", owner_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, row, repo, owner, spans``, read back from the shared folder.

    Texts are scanned once.  ``row`` tells rows with equal ids apart.  Values are
    only kept as hashes, so no secret is written.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    folder = run_dir(docs.sparkSession, "secrets")
    docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                F.coalesce(repo_col, F.lit("")).alias("repo"), F.coalesce(owner_col, F.lit("")).alias("owner"),
                F.concat(*(_found(text, kind) for kind in range(len(KINDS)))).alias("spans")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners per candidate hash.

    Copies collapse to one row per holder before they meet, so a key that a
    third of all documents quote costs no more than its holders.
    """
    holders = found.groupBy("hash", "repo", "owner").agg(F.count(F.lit(1)).alias("uses"))
    return holders.groupBy("hash").agg(F.countDistinct("repo").alias("repos"),
                                       F.countDistinct("owner").alias("owners"),
                                       F.sum("uses").alias("uses"))


def judge_candidates(found: DataFrame, shared_by: int = 3) -> DataFrame:
    """Candidates with ``repos, owners, uses`` and ``live``.

    A value held by fewer than ``shared_by`` owners and repositories looks live.
    """
    counts = ownership(found)
    return found.join(counts, "hash").withColumn(
        "live", (F.col("owners") < shared_by) & (F.col("repos") < shared_by))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repo_col: str = "source", owner_col: str = "source", shared_by: int = 3) -> DataFrame:
    """One row per document with its spans: ``doc_id, spans``.

    ``spans`` holds ``(start, end, kind, live, owners)`` in order of start, then
    kind.  A ``mixed`` value is only listed when a single owner holds it.
    """
    rows = find_candidates(docs, id_col, text_col, repo_col, owner_col)
    judged = judge_candidates(rows.select("row", "repo", "owner", F.inline("spans")), shared_by)
    mixed = [k[0] for k in KINDS].index("mixed")
    judged = judged.filter((F.col("kind") != mixed) | (F.col("owners") <= 1))
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_set(
        F.struct("start", "kind", "end", "live", "owners"))).alias("spans"))
    return (rows.select("doc_id", "row").join(spans, "row", "left")
            .select("doc_id", F.coalesce("spans", F.array()).alias("spans")))


def span_text(span: Column) -> Column:
    """A span written as ``kind:start:end``."""
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    return F.concat_ws(":", F.element_at(names, span["kind"] + 1), span["start"], span["end"])

"""Credentials in text, told apart by who owns them across the corpus.

Patterns find assigned secrets, access keys and long hexadecimal strings.  Any
other long token that looks random or has the form of a known provider's keys is
a candidate; names made of words, slugs of addresses and UUIDs are not.  The hashes of
all of them are counted over the whole corpus by distinct repositories and
owners: a string that many owners share is a widely copied example, one that
stays with a few looks live.  Live-looking candidates become spans of the kind
``live``; spans of the patterns always stay and say which of the two they are.

Everything is DataFrame functions; the text never leaves the executors' JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelspark.llm.stages import staged, text_or_empty
from panelspark.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind, pattern, group with the secret, fewest characters of that group
KINDS = (
    ("assign", ASSIGN, 1, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
)
CANDIDATE = r"(?<![A-Za-z0-9_/-])((?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,})"
#: Beginnings of keys that providers give out.
PROVIDER_KEY = r"^(gh[opsru]_|github_pat_|glpat-|hf_|npm_|sk_live_|rk_live_|xox[abprs]-|AIza|ya29)"
UUID = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
#: Places in a name where another kind of character begins: digits, or a capital after a small letter.
TURN = r"(?<=[a-z])[A-Z]|(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"
#: Random strings turn at two to three fifths of their characters, names made of words at up to a fifth.
LEAST_TURNS = 0.25
#: Strings found with more owners than this are examples that people copy.  A live
#: credential also turns up in a few places, and missing it costs more than masking an example.
MOST_OWNERS = 10
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
_OWNED = "array<struct<start:int,rank:int,end:int,kind:string,repositories:bigint,owners:bigint,live:boolean>>"


def _found(kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost, non-overlapping matches as spans in code points.

    ``split`` gives the gaps between matches, so running sums of gap and match
    lengths are the positions.  Texts without a match skip the work."""
    text, regex = text_or_empty(), F.lit(pattern)
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.regexp_extract_all(text, regex, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                F.lit(kind).alias("kind"), part["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(_SPAN)
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def looks_random(value: Column) -> Column:
    """Whether a token is no name, slug or UUID: its kinds of characters alternate too often, in several groups of digits."""
    turns = F.size(F.regexp_extract_all(value, F.lit(TURN), F.lit(0)))
    groups = F.size(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)))
    random = (turns >= F.length(value) * LEAST_TURNS) & (groups >= 2) & ~value.rlike(UUID)
    return random | value.rlike(PROVIDER_KEY)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind as listed, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def owners(found: DataFrame) -> DataFrame:
    """``digest, repositories, owners, live`` for every value in ``found``.

    Every owner of a text counts, also where others hold a copy of it.  Rows that
    agree in text and owner are dropped before each shuffle, so a string that is
    in every document is no hot key."""
    held = found.filter(F.size("base") + F.size("more") > 0).dropDuplicates(["text_hash", "repository", "owner"])
    values = held.select(F.explode(F.concat("base", "more")).alias("span"), "repository", "owner")
    values = values.select(F.sha2("span.value", 256).alias("digest"), "repository", "owner").distinct()
    return values.groupBy("digest").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    ).withColumn("live", F.col("owners") <= MOST_OWNERS)


def find_secrets(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """Per row of ``docs``: ``doc_id, text_hash, base, live``, arrays of spans with their repositories and owners.

    ``repository`` and ``owner`` name the columns that say where a text is from;
    null counts as one more owner.  A candidate that overlaps a span of the
    patterns is that span and not reported again."""
    spans = [_found(kind, rank, pattern, group, least) for rank, (kind, pattern, group, least) in enumerate(KINDS)]
    where = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    found = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), where(repository).alias("repository"),
                        where(owner).alias("owner"), F.concat(*spans).alias("base"),
                        _found("live", len(KINDS), CANDIDATE, 1, 24).alias("more"))
    apart = lambda span: ~F.exists("base", lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"]))
    found = staged(found.withColumn("more", F.filter("more", lambda span: looks_random(span["value"]) & apart(span))), "secret-candidates")
    # equal texts have equal spans, so each text is judged once
    texts = found.filter(F.size("base") + F.size("more") > 0).select("text_hash", F.concat("base", "more").alias("spans")).dropDuplicates(["text_hash"])
    span = F.struct("span.start", "span.rank", "span.end", "span.kind", "repositories", "owners", "live")
    judged = (texts.select("text_hash", F.explode("spans").alias("span")).withColumn("digest", F.sha2("span.value", 256))
              .join(owners(found), "digest").groupBy("text_hash").agg(F.array_sort(F.collect_list(span)).alias("spans")))
    of_patterns = lambda s: s["rank"] < len(KINDS)
    spans = F.coalesce("spans", F.array().cast(_OWNED))
    return found.select("doc_id", "text_hash").join(judged, "text_hash", "left").select(
        "doc_id", "text_hash", F.filter(spans, of_patterns).alias("base"),
        F.filter(spans, lambda s: ~of_patterns(s) & s["live"]).alias("live"))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, repositories, owners, status`` for every row of ``docs``.

    ``spans`` lists all spans; ``base_sha256`` is taken over those of the
    patterns.  The last three are arrays in the order of ``spans``: where each
    credential occurs, and whether it is ``live`` or ``copied``.  Null, empty and
    clean texts have zero counts and no spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.concat("base", "live"))
    return find_secrets(docs).select("doc_id", *(count(kind) for kind, *_ in KINDS),
                                     F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                                     _listed(every).alias("spans"),
                                     *(F.transform(every, lambda s: s[name]).alias(name) for name in ("repositories", "owners")),
                                     F.transform(every, lambda s: F.when(s["live"], "live").otherwise("copied")).alias("status"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by ``[SECRET]``; overlapping spans become one.

    Texts without spans and all other columns stay as they are."""
    spans = find_secrets(docs).filter(F.size("base") + F.size("live") > 0).select(
        F.col("doc_id").alias("_secret_doc"), F.col("text_hash").alias("_secret_text"),
        F.array_sort(F.concat("base", "live")).alias("_secret_spans")).dropDuplicates(["_secret_doc", "_secret_text"])
    same = F.col("doc_id").eqNullSafe(F.col("_secret_doc")) & (F.xxhash64(text_or_empty()) == F.col("_secret_text"))

    def step(done: Column, span: Column) -> Column:
        begins = span["start"] >= done["at"]
        kept = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(begins, F.concat(done["text"], kept, F.lit("[SECRET]"))).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cleaned = F.aggregate("_secret_spans", start, step, lambda done: F.concat(
        done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    text = F.when(F.col("_secret_spans").isNull(), F.col("text")).otherwise(cleaned).alias("text")
    return docs.join(spans, same, "left").select(*(text if c == "text" else F.col(c) for c in docs.columns))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every whole text of ``documents``."""
    return secret_spans(read_table(spark, tables_dir, "documents"))

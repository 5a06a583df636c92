"""Quality rules: which documents read like a trusted part of the corpus.

A document first has to pass two plain rules (enough words, not mostly repeated
passages).  Then it is scored by how much more likely its character n-grams
are under the trusted documents than under the whole corpus.  Every three
characters in a row are an n-gram, white space included, so junk shows wherever
it stands: around words, inside them, or as one long string without a space.
N-grams are hashed into buckets, two multinomials over the buckets are counted,
and the score is the mean log-likelihood ratio of the document's n-grams.

Everything is a Spark SQL expression.  The corpus is read once for the counts,
for which the texts are shuffled to the trusted ids: compressed, they are smaller
than their n-grams.  The verdict is then a row-wise expression, so filtering
needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.corpus import read_corpus, written

#: ASCII white space: the only characters that separate words.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: Hash buckets of the two multinomials; so many weights are held as a constant in the plan.
BUCKETS = 1 << 14
NGRAM = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Labelled good text scores above -0.1, labelled poor text below -0.6.
MIN_SCORE = -0.3


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def _units(text: Column) -> Column:
    """The text with two bytes for each character, so that any n-gram is found without reading from the start."""
    return F.encode(F.coalesce(text, F.lit("")), "UTF-16BE")


def _ngram_starts(units: Column) -> Column:
    """Where the n-grams of ``units`` start; null if it is too short for one."""
    size = F.octet_length(units)
    return F.when(size >= 2 * NGRAM, F.sequence(F.lit(1), size - (2 * NGRAM - 1), F.lit(2)))


def _ngram_bucket(units: Column, start: Column, buckets: int = BUCKETS) -> Column:
    """Hash bucket of the n-gram at ``start``."""
    return F.pmod(F.xxhash64(F.substring(units, start, F.lit(2 * NGRAM))), F.lit(buckets)).cast("int")


def _score(text: Column, weights: Column) -> Column:
    """Mean weight of the text's n-grams, 0 without any."""
    # As a lambda's variable the bytes are held; a column's would be copied for every n-gram.
    total = lambda units: F.aggregate(_ngram_starts(units), F.lit(0.0), lambda acc, k: acc + F.get(weights, _ngram_bucket(units, k)))
    mean = lambda units: total(units) / (F.octet_length(units) / 2 - (NGRAM - 1))
    return F.coalesce(F.get(F.transform(F.array(_units(text)), mean), F.lit(0)), F.lit(0.0))


def duplicate_lines(text: Column) -> Column:
    """How many lines holding a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _marked_windows(words: str, width: str) -> Column:
    """For each window of three words its hash with the window's position in the ``width`` lowest bits, sorted.

    Equal windows then stand side by side.  A thousand words leave 54 bits to
    the hash, a million words 44.
    """
    marked = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.call_function("shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), F.col(width)).bitwiseOR(i.cast("long")),
    )
    return F.sort_array(marked)


def _repeated(marked: str, width: str) -> Column:
    """Positions of the windows that have an equal one, ascending."""
    # Two hashes are equal if their exclusive or leaves only position bits.
    limit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(width))
    same = lambda x, y: x.bitwiseXOR(y).between(0, limit - 1)
    again = F.filter(marked, lambda x, j: same(x, F.get(marked, j + 1)) | ((j > 0) & same(x, F.get(marked, F.greatest(j - 1, F.lit(0))))))
    return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(limit - 1)))


def _covered(starts: str) -> Column:
    """How many words the three-word windows starting at ``starts`` cover together."""
    before = lambda k: F.get(starts, F.greatest(k - 1, F.lit(0)))
    added = F.transform(starts, lambda s, k: F.when(k == 0, F.lit(3).cast("long")).otherwise(F.least(F.lit(3).cast("long"), s - before(k))))
    return F.aggregate(added, F.lit(0).cast("long"), lambda total, new: total + new)


def ngram_model(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(bucket, weight)``: the log ratio of trusted to raw probability.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` holds the ids of trusted
    documents.  Both counts cover every n-gram of every document they speak of.  A
    bucket's trusted probability is smoothed towards its raw one, so unseen
    n-grams weigh nothing until the corpus has shown them often.  Without any
    trusted document all weights are 0.
    """
    # Trusted ids grow with the corpus, so they are never broadcast.
    marks = trusted.where(F.col("doc_id").isNotNull()).select("doc_id").distinct().withColumn("_trusted", F.lit(1))
    counts = (
        docs.select("doc_id", "text")
        .join(marks.hint("shuffle_hash"), "doc_id", "left")
        .select("_trusted", _units(F.col("text")).alias("units"))
        # explode() would first filter on the size of the array and so build it twice.
        .select("_trusted", "units", F.explode_outer(_ngram_starts(F.col("units"))).alias("start"))
        .where(F.col("start").isNotNull())
        .groupBy(_ngram_bucket(F.col("units"), F.col("start"), buckets).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("raw"), F.count("_trusted").alias("target"))
    )
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    full = every.join(counts, "bucket", "left").select("bucket", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("raw", "target")])
    full = written(full, "ngram-counts")  # read three times below, counted once
    sums = full.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    raw_sum, target_sum = sums.select("raw").scalar(), sums.select("target").scalar()
    ratio = F.log((F.col("target") + 1) / (F.col("raw") * target_sum / raw_sum + 1))
    return full.select("bucket", F.when(target_sum > 0, ratio).otherwise(0.0).alias("weight"))


def weights_of(model: DataFrame) -> Column:
    """The model's weights as one constant array, in bucket order.

    Lambdas can't hold a subquery, and a joined column would be copied into
    every row; ``BUCKETS`` numbers travel through the driver instead.
    """
    entries = model.agg(F.sort_array(F.collect_list(F.struct("bucket", F.round("weight", 5).alias("weight")))).alias("entries"))
    text = entries.select(F.array_join(F.transform("entries", lambda x: x["weight"].cast("string")), ",")).first()[0]
    return F.split(F.lit(text), ",").cast("array<double>")


def judged(docs: DataFrame, weights: Column) -> DataFrame:
    """``(doc, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept)``.

    ``doc`` is the whole input row, so no column of it can clash.  A null text
    has no words and fails, as does any text under ``MIN_WORDS`` words.
    Repeated rows get the same verdict.
    """
    # An array that a lambda looks into has to be a column of its own: inlined,
    # it would be computed anew for every element.
    text = F.col("doc.text")
    rows = docs.select(F.struct("*").alias("doc")).select("doc", words_of(text).alias("words"))
    rows = rows.select("doc", "words", F.length(F.bin(F.size("words"))).alias("width"))
    rows = rows.select("doc", "words", "width", _marked_windows("words", "width").alias("marked"))
    rows = rows.select("doc", "words", _repeated("marked", "width").alias("starts"))
    measured = rows.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        _covered("starts").alias("n_repeat_words"),
        _score(text, weights).alias("score"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= MIN_SCORE))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")


def quality_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_corpus(spark, root, "documents")
    rows = judged(docs, weights_of(ngram_model(docs, trusted_ids(read_corpus(spark, root, "labels")))))
    return rows.select(F.col("doc.doc_id").alias("doc_id"), *[c for c in rows.columns if c != "doc"])


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns of ``docs``."""
    rows = judged(docs, weights_of(ngram_model(docs, trusted_ids(labels)))).select("doc", "kept", F.monotonically_increasing_id().alias("row"))
    # The row number keeps Spark from moving the filter below the measures, which would compute them twice.
    return rows.where(F.col("kept") & (F.col("row") >= 0)).select("doc.*")

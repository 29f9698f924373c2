"""Quality rules: short and repetitive texts, and lines that many documents of a host share.

Everything here is built from DataFrame functions. Lines are normalised and
hashed, and each host counts the distinct documents that hold a line. Lines
above the limit are boilerplate: they are removed, and documents that lose most
of their text with them are rejected.

Copies of one document must not turn its lines into boilerplate. Lines in many
rows of a host are therefore only candidates, and documents are told apart by
their other text, their own. Documents with little own text are either copies
or thin pages, a frame around a line or two. An edited line of a copy shares
three-word windows with the host's common lines, a page's own line does not.
Copies count as one document, thin pages each as one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.session import stored

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A line is boilerplate when it is in over MAX_LINE_PERCENT of its host's documents and in over MIN_LINE_DOCUMENTS.
MAX_LINE_PERCENT = 1
MIN_LINE_DOCUMENTS = 20
# A document is depleted when boilerplate makes up more than this share of its line text.
MAX_REMOVED_PERCENT = 75
# A line is known by its WINDOWS_PER_LINE smallest window hashes. With MIN_SHARED_PERCENT of them in common lines, it is an edited one.
WINDOWS_PER_LINE = 8
MIN_SHARED_PERCENT = 25


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    Window hashes and positions share one long (the position takes only the
    bits that the text's length needs), so one sort brings equal windows together.
    """
    def count(hashes: Column) -> Column:
        bits = F.ceil(F.log2(F.size(hashes) + F.lit(2))).cast("int")
        window = F.transform(hashes, lambda h, i: F.call_function(
            "shiftleft", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), bits).bitwiseOR(i.cast("long")))
        ordered = F.sort_array(F.slice(window, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))))
        return _let(ordered, lambda s: repeats(s, bits))

    def repeats(ordered: Column, bits: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0, F.lit(False))

        twice = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i + 1)) | same(x, F.get(ordered, i - 1)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return _let(F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask))), covered)

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda x, i: F.coalesce(F.least(F.get(starts, i + 1) - x, F.lit(3)), F.lit(3).cast("long"))),
                           F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), count)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line)))


def _line_windows(line: Column) -> Column:
    """The smallest hashes of a line's three-word windows; a line of fewer words is one window."""
    def smallest(words: Column) -> Column:
        windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))),
                              lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
        return F.slice(F.sort_array(windows), 1, WINDOWS_PER_LINE)

    return _let(F.split(F.lower(F.btrim(line)), " "), smallest)


def _chars(lines: str) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + line["chars"])


def _mark(line: Column) -> Column:
    """A number that is smallest for one line of a text, picked by hash with a chance in proportion to its length."""
    even = (line["hash"].bitwiseAND(F.lit((1 << 53) - 1)) + 1) / F.lit(float(1 << 53))
    return -F.log(even) / line["chars"]


def _thin_pages(marked: DataFrame, rows: DataFrame) -> DataFrame:
    """(row, ``page``) of the rows in ``marked`` that have a line unlike the common lines of their host.

    ``page`` is the smallest hash of such a line. Copies of a text, edited or not, have none.
    """
    lines = stored(marked.join(rows.select("row", "line_windows"), "row")
                   .select("row", "host", F.transform("common", lambda line: line["hash"]).alias("common"), F.inline("line_windows"))
                   .select("row", "host", "hash", "windows", F.array_contains("common", F.col("hash")).alias("is_common")), "lines-of-thin-texts")
    known = lines.filter("is_common").select("host", F.explode("windows").alias("window")).distinct()
    own = lines.filter("not is_common").groupBy("host", "hash").agg(F.any_value("windows").alias("windows"))
    edited = (own.select("host", "hash", F.size("windows").alias("size"), F.explode("windows").alias("window"))
              .join(known, ["host", "window"]).groupBy("host", "hash", "size").agg(F.count(F.lit(1)).alias("shared"))
              .filter(100 * F.col("shared") >= MIN_SHARED_PERCENT * F.col("size")))
    return (lines.filter("not is_common").join(edited, ["host", "hash"], "left_anti")
            .groupBy("row").agg(F.min("hash").alias("page")))


def _boilerplate(rows: DataFrame) -> DataFrame:
    """Per row with boilerplate lines: their hashes and how many characters of the text they make up."""
    limits = rows.groupBy("host").agg((F.count(F.lit(1)) * MAX_LINE_PERCENT / 100).alias("limit"))

    def above_limit(holders: DataFrame, name: str) -> DataFrame:
        counted = holders.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("documents")).filter(F.col("documents") > MIN_LINE_DOCUMENTS)
        return stored(counted.join(limits, "host").filter("documents > limit").select("host", "hash"), name)

    hashes = F.transform("lines", lambda line: line["hash"])
    candidates = above_limit(rows.select("host", F.explode(F.array_distinct(hashes)).alias("hash")), "common-lines")
    common = (rows.select("row", "host", F.inline("lines")).join(candidates, ["host", "hash"])
              .groupBy("row", "host").agg(F.collect_list(F.struct("hash", "chars")).alias("common")))
    own = F.array_min(F.array_except(F.transform("lines", _mark), F.transform("common", _mark)))
    mostly_common = 100 * _chars("common") > MAX_REMOVED_PERCENT * _chars("lines")
    marked = stored(common.join(rows.select("row", "lines"), "row")
                    .select("row", "host", "common", own.alias("own"), mostly_common.alias("mostly_common")), "common-lines-of-texts")
    # Stored on their own, these few rows are known to be few: the texts' windows need no exchange to meet them.
    thin = stored(marked.filter("mostly_common").select("row", "host", "common"), "thin-texts")
    pages = _thin_pages(thin, rows)
    named = F.when(F.col("mostly_common"), F.coalesce("page", F.lit(0))).otherwise(F.xxhash64("own"))
    holding = stored(marked.join(pages, "row", "left").select("row", "host", "common", named.alias("document")), "told-apart-texts")
    boilerplate = above_limit(holding.select("host", "document", F.explode("common.hash").alias("hash")).distinct(), "boilerplate-lines")
    return (holding.select("row", "host", F.inline("common")).join(boilerplate, ["host", "hash"])
            .groupBy("row").agg(F.sum("chars").alias("removed"), F.collect_set("hash").alias("boilerplate")))


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of words, symbols, repeated lines and repeated words, and ``base_failed``.

    Also adds ``lines``, hash and length of each line that has a word, and
    ``line_windows``, hash and smallest window hashes of each such line. Null
    texts count as empty, have no words and fail.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        "_words": F.filter(F.split(whole, SPACES), lambda w: w != ""),
        "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))})
    measured = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.char_length(whole) - F.char_length(F.regexp_replace(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct(F.transform("_lines", lambda line: F.xxhash64(line))))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "lines": F.transform("_lines", lambda line: F.struct(_line_hash(line).alias("hash"), F.char_length(line).alias("chars"))),
        "line_windows": F.transform("_lines", lambda line: F.struct(_line_hash(line).alias("hash"), _line_windows(line).alias("windows")))})
    return measured.drop("_words", "_lines").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def judge(docs: DataFrame, text: str = "text", host: str = "source", keep_text: bool = False) -> DataFrame:
    """``docs`` with the measures, ``boilerplate`` (hashes of its lines above the limit) and ``kept``.

    Without a host, documents belong to one unnamed host. Each row is judged by
    its own text; repeated rows get equal verdicts. The text itself is
    carried along only with ``keep_text``. The result is read from a
    table under the shared checkpoint folder, so the texts are measured once.
    """
    measured = with_text_measures(docs.withColumn("host", F.coalesce(F.col(host), F.lit(""))), text)
    rows = stored((measured if keep_text else measured.drop(text))
                  .withColumn("row", F.monotonically_increasing_id()), "measured-texts")
    depleted = 100 * F.coalesce("removed", F.lit(0)) > MAX_REMOVED_PERCENT * F.col("line_chars")
    judged = rows.withColumn("line_chars", _chars("lines")).drop("host", "lines", "line_windows").join(_boilerplate(rows), "row", "left")
    return judged.withColumn("kept", ~F.col("base_failed") & ~depleted).drop("row", "removed", "line_chars")


def clean(docs: DataFrame, text: str = "text", host: str = "source", size: str = "n_chars") -> DataFrame:
    """The kept documents without their boilerplate lines, in the columns of ``docs``; ``size`` follows the text."""
    judged = judge(docs.select(F.struct("*").alias("document"), F.col(text).alias("text"), F.col(host).alias("source")), keep_text=True)
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate", _line_hash(line))), "\n")
    cleaned = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(left)
    rows = judged.filter("kept").select("document.*", cleaned.alias("_cleaned"))
    changed = {text: F.col("_cleaned")} | ({size: F.char_length("_cleaned").cast("long")} if size in docs.columns else {})
    return rows.withColumns(changed).select(docs.columns)

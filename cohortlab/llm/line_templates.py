"""Lines that recur across documents, found as templates with variable fields, and their removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.common import run_folder, stored

#: Leading tokens that a branch of the template tree fixes.
LEADING_TOKENS = 3
#: From so many tokens on, every other token of a line may vary, and from so many on either half of it.
FLEXIBLE_TOKENS, HALVED_TOKENS = 8, 16
#: Lines of fewer tokens are short: unrelated texts hold them by chance.
SHORT_TOKENS = 5
#: Different texts that must hold a short line, and those that must hold a template with open fields.
SHORT_TEXTS, OPEN_TEXTS = 20, 20
#: Blanks that count as one space.
BLANKS = r"[ \t\r\f\x0B]{2,}|[\t\r\f\x0B]"
#: A number, with its decimal and grouping marks.
NUMBER = r"[0-9]+(?:[.,][0-9]+)*"
#: Words that a template with open numbers must keep; they must also be more than half of its tokens.
FIXED_WORDS = 3
#: A token with letters and no digits, or four letters of a script that puts no blanks between words.
WORD = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{4}"
        r"|(?<!\S)[^\s0-9\p{L}]*+\p{L}[^\s0-9]*+(?!\S)")
#: What a line must hold to be looked at.
SAYS_SOMETHING = r"[\p{L}0-9]"
#: How lines of source code end, and the share of a document's lines that makes it source code.
CODE_LINE, CODE_SHARE = r"[{}();:\]>][ \t\r]*(?:\n|\z)", 0.2


def _single_spaces(text: Column) -> Column:
    """Text with every run of blanks as one space. Most texts have no such run, which a plain search tells faster."""
    odd = F.contains(text, F.lit("  "))
    for blank in "\t\r\f\v":
        odd = odd | F.contains(text, F.lit(blank))
    return F.when(odd, F.regexp_replace(text, BLANKS, " ")).otherwise(text)


def _tokens(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _leading(line: Column, count: Column) -> Column:
    """The first ``count`` tokens, or the last if it is negative."""
    return F.call_function("substring_index", line, F.lit(" "), count)


def _masked(text: Column) -> Column:
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, NUMBER, "0")).otherwise(text)


def _branch(line: Column, n: Column) -> Column:
    """The branch of the template tree that a line of n tokens belongs to."""
    return F.xxhash64(n, _masked(_leading(line, F.lit(LEADING_TOKENS))))


def _keeps_text(line: Column) -> Column:
    """Whether a line says enough without its numbers. Rows of data do not: each is content of its own."""
    words = F.regexp_count(line, F.lit(WORD))
    return F.when(line.rlike("[0-9]"), (words >= FIXED_WORDS) & (2 * words > _tokens(line))).otherwise(True)


def _open_templates(line: Column, n: Column) -> list[Column]:
    """Hashes of up to five templates with open fields that a line of n tokens fits within its branch, else null.

    ``line`` has its numbers masked. The first leaves only them open; longer lines also fit templates that leave every
    other token or one half open, so lines that differ in one field, or in half of them, still meet.
    """
    half, lead = F.shiftright(n, 1), _leading(line, F.lit(LEADING_TOKENS))
    every_other = lambda which: F.trim(F.regexp_replace(line, "([^ ]++)(?: ([^ ]++))?", f"${which}"))

    def part(which: int, least: int, kept: Column) -> Column:
        return F.when(n >= least, F.when(_keeps_text(kept), F.xxhash64(F.lit(which), n, lead, kept)))

    return [F.xxhash64(line), part(1, FLEXIBLE_TOKENS, every_other(1)), part(2, FLEXIBLE_TOKENS, every_other(2)),
            part(3, HALVED_TOKENS, _leading(line, half)), part(4, HALVED_TOKENS, _leading(line, half - n))]


def _recurring_lines(lines: DataFrame, template: str, texts: Column) -> DataFrame:
    """Lines (doc_id, line) whose template at least ``texts`` different texts hold, but for its first document's.

    The texts must also differ in their other lines: copies that only repeat each other make no template.
    """
    recurring = (lines.groupBy(template).agg(F.min("doc_id").alias("first_doc"), F.count_distinct("all_lines").alias("texts"), F.min("tokens").alias("tokens"),
                                             (F.min("other_lines") != F.max("other_lines")).alias("others"))
                 .where(F.col("others") & (F.col("texts") >= texts)).select(template, "first_doc"))
    return lines.join(recurring, template).where("doc_id > first_doc").select("doc_id", "line")


def drop_recurring_lines(documents: DataFrame, folder: str, short_texts: int = SHORT_TEXTS, open_texts: int = OPEN_TEXTS) -> DataFrame:
    """Remove lines whose template recurs across documents, but for the first document that holds it.

    ``documents`` has doc_id (long, unique, not null) and text. A whole line recurs when two different texts hold it,
    wherever it stands, and a short one when ``short_texts`` do. Lines of one form that differ in numbers or words may
    state different facts, so a template with such open fields recurs only from ``open_texts`` texts on. The tree
    branches by token count and then by leading tokens; templates are looked for in branches that hold enough lines.

    Some lines always stay: those without a letter or digit, and all lines of source code, which would break
    without them. Whole copies of a document, and those that differ in one line alone, stay whole for near-duplicate
    removal to judge. The document with the smallest doc_id keeps its lines, so no content leaves the corpus.

    Returns all columns with the new text, and lines_dropped (an own column of that name is replaced). A null
    text stays null, and a document may be left with an empty text. Line hashes are kept in ``folder``.
    """
    bits = F.lit((1 << 60) - 1)
    line_hash = lambda line: F.when(line == "", F.lit(0).cast("long")).otherwise(F.xxhash64(line).bitwiseAND(bits))
    line, n = F.col("line_text"), F.col("tokens")
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    code = (breaks > 0) & (F.regexp_count("text", F.lit(CODE_LINE)) >= CODE_SHARE * (breaks + 1))
    lines = (documents.where(~code)
             .select("doc_id", F.split(_single_spaces(F.col("text")), "\n").alias("parts"))
             .select("doc_id", "parts", F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: (total + line_hash(F.trim(part))).bitwiseAND(bits)).alias("all_lines"))
             .select("doc_id", "all_lines", F.posexplode("parts").alias("line", "line_text"))
             .withColumn("line_text", F.trim(line)).where(F.substring(line, 1, 20).rlike(SAYS_SOMETHING) | line.rlike(SAYS_SOMETHING))
             .withColumn("tokens", _tokens(line)))
    hashed = stored(lines.select("doc_id", "line", "all_lines", (F.col("all_lines") - line_hash(line)).bitwiseAND(bits).alias("other_lines"),
                                 "tokens", F.xxhash64(line).alias("whole"), _branch(line, n).alias("branch")), folder, "lines")
    whole = _recurring_lines(hashed, "whole", F.when(n < SHORT_TOKENS, short_texts).otherwise(2))
    # most branches hold too few lines for a template, and only the others' lines are looked at again
    branches = stored(hashed.groupBy("branch").count().where(F.col("count") >= open_texts).select("branch"), folder, "branches")
    open_lines = stored(lines.withColumn("branch", _branch(line, n)).join(branches, "branch")
                        .withColumn("other_lines", (F.col("all_lines") - line_hash(line)).bitwiseAND(bits))
                        .where(_keeps_text(line)).withColumn("line_text", _masked(line))
                        .select("doc_id", "line", "all_lines", "other_lines", "tokens", F.explode(F.array(*_open_templates(line, n))).alias("template"))
                        .where("template IS NOT NULL"), folder, "templates")
    varied = _recurring_lines(open_lines, "template", F.greatest(F.lit(open_texts), F.when(n < SHORT_TOKENS, short_texts).otherwise(2)))
    dropped = whole.union(varied).groupBy("doc_id").agg(F.collect_set("line").alias("_dropped"))
    kept = F.expr("transform(array_except(sequence(0, size(_parts) - 1), _dropped), i -> _parts[i])")
    columns = [c for c in documents.columns if c != "lines_dropped"]
    return (documents.select(*columns).join(dropped.hint("merge"), "doc_id", "left")
            .withColumn("_parts", F.when(F.col("_dropped").isNotNull(), F.split("text", "\n")))
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("lines_dropped", F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")))
            .select(*columns, "lines_dropped"))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without recurring lines: doc_id, text, lines_dropped."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(documents, run_folder(spark, "lines"))

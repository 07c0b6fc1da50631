"""From raw documents to packed training sequences: ``run`` applies the stages in order to a folder's documents.

Documents have doc_id (unique, not null), text, lang and source; n_chars follows the text if there is one. Any other
column, whatever its name, passes all stages but the last unchanged. Null, empty and letterless texts go in the first stage,
a null source counts as a source, and an empty table gives an empty result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.common import run_folder, stored
from cohortlab.llm.languages import UNDETERMINED, label_languages, learn_languages
from cohortlab.llm.line_templates import drop_recurring_lines
from cohortlab.llm.mixing import cycled_weights, mix_sources
from cohortlab.llm.near_duplicates import near_duplicate_groups
from cohortlab.llm.packing import pack_documents


def folded(docs: DataFrame, *used: str) -> DataFrame:
    """Put all columns but the used ones into one, so that none of their names clashes with a stage's own."""
    others = [F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(docs.columns) if name not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("filled"), *others).alias("folded"))


def unfolded(result: DataFrame, docs: DataFrame, *used: str, **changed: Column) -> DataFrame:
    """Give a result of folded documents the columns of ``docs`` again, some of them changed."""
    columns = {name: F.col(name) if name in used else F.col(f"folded.c{k}") for k, name in enumerate(docs.columns)}
    return result.select(*[changed.get(name, column).alias(name) for name, column in columns.items()])


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a known language; a missing language label is filled in."""
    model = learn_languages(docs.where("lang IS NOT NULL"))
    known = label_languages(folded(docs, "text", "lang"), model).where(F.col("lang_pred") != UNDETERMINED)
    return unfolded(known, docs, "text", "lang", lang=F.coalesce("lang", "lang_pred"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents that held nothing else."""
    lines = drop_recurring_lines(folded(docs, "doc_id", "text"), run_folder(spark, "lines"))
    return unfolded(lines.where(F.trim("text") != ""), docs, "doc_id", "text", n_chars=F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicate_groups(docs, run_folder(spark, "near-duplicates"))
    return docs.join(groups.where("kept").select("doc_id").hint("merge"), "doc_id", "left_semi")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their target weights."""
    sized, mix = mix_sources(docs, cycled_weights(docs), run_folder(spark, "mixing"))
    copies = (mix.groupBy("doc_id").agg(F.sum("words").alias("taken")).join(sized.select("doc_id", "size"), "doc_id")
              .select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")).where("copies > 0"))
    taken = folded(docs, "doc_id").join(copies.hint("merge"), "doc_id").select("doc_id", "folded", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return unfolded(taken, docs, "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [("language", keep_languages), ("lines", drop_boilerplate), ("near duplicates", drop_near_duplicates),
          ("mix", mix_by_source), ("pack", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``sf_dir``; each stage's result is written and read again."""
    folder, docs = run_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs

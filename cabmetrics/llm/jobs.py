"""Each operator applied to the tables of a folder, with production settings.

Every job takes ``(spark, tables_dir)``, works on all rows of its table and
returns one row per document, page, piece or conversation.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm import bpe, chat, html_text, mixing, packing, pii, quality, simhash, toxicity, warc, whitening
from cabmetrics.llm.periodic_runs import periodic_runs
from cabmetrics.llm.words import word_count
from cabmetrics.plans.output import persist_table

#: Shingle length and largest bit distance of near duplicates.
NEAR = {"shingle_words": 3, "radius": 3}
SEQUENCE = 2048
TOKENIZER, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"


def tokenizer_path() -> str:
    """The tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


@cache
def surrogate_key() -> str:
    """The secret that surrogates depend on: ``SURROGATE_KEY``, whose runs agree, or else one drawn for this process."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced by surrogates."""
    replaced = pii.replace_entities(read(spark, tables_dir, "documents").select("doc_id", "text"), surrogate_key())
    return pii.checked(replaced).select(
        "doc_id", "text", F.size("entities").cast("long").alias("n_replaced"), F.array_distinct("entities.kind").alias("kinds")
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every document, with the measures behind it."""
    judged = quality.judge(read(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "failed_rules")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near duplicates."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), **NEAR)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every token piece of the documents in sequences of 2048 tokens."""
    return place_pieces(read(spark, tables_dir, "documents"))


def place_pieces(documents: DataFrame) -> DataFrame:
    """The pieces of ``documents`` with a checksum of their ids and their place in the sequences."""
    pieces = packing.token_pieces(documents, tokenizer_path(), SEQUENCE)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    documents = read(spark, tables_dir, "documents")
    queue = persist_table(
        spark, documents.select("doc_id", word_count(F.col("text")).alias("size"), *mixing.queue_key()), "mixing", "queue"
    )
    return mixing.apply_mix(queue, mixing.plan_mix(queue)).select("doc_id", "size", "source_size", "target", "taken")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of a corpus, fitted on the labels that are not held out."""
    return toxicity.fit(documents, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out."""
    documents = read(spark, tables_dir, "documents")
    model = toxicity_model(documents, read(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of the turns and of the text under the loss mask."""
    back = chat.read_back(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


#: Capture date written into archives of pages that carry none.
CAPTURED = "2024-01-01T00:00:00Z"


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as found in the WARC archives written from the pages."""
    archives = warc.write_archives(read(spark, tables_dir, "pages"), CAPTURED)
    return warc.read_archives(archives, ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, tables_dir, "pages")
    return pages.select("page_id", "url", html_text.main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading components, centred and scaled to variance one."""
    return whitening.whiten(read(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    documents = read(spark, tables_dir, "documents").select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("both"))
    return documents.select("doc_id", "both.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all its runs and of the text without their repetitions."""
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Of equally long runs the one that starts first is the longest, then the one with the smaller period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("below"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest")["before"]).alias("start"),
        F.col("longest")["length"].alias("length"),
        (-F.col("longest")["below"]).alias("period"),
        F.floor(1000 * F.col("longest")["length"] / -F.col("longest")["below"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

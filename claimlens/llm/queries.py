"""Ready-to-run corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

They apply the operators of this package to the whole tables ``documents``,
``labels`` and ``conversations`` of a data folder and return digests of the
results: ids, counts and checksums instead of texts. Tokenizer files are read
from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import token_counts as counts
from claimlens.llm import alignment, archives, chat, languages, line_rules, packing, passages, quality, simhash, sketches, vector_codes, word_codec
from claimlens.llm.texts import sample_key
from claimlens.session import stored


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 1024 tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return counts.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 1024).alias("over_limit"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its token count and checksums of the ids and of the text decoded from them."""
    path = tokenizer_file("word_bpe_49k.json")
    ids = word_codec.with_token_ids(documents(spark, data_dir).select("doc_id", "text"), path).drop("text")
    return word_codec.with_decoded_text(ids, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: its place in a packed sequence of at most 1024 tokens, and its ids' checksum."""
    pieces = packing.pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash and the smallest doc_id among its near copies."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conversation, read back from its training text: turns, text under the loss flags, and length."""
    return chat_digests(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Counts and checksums of the training text of each conversation."""
    return chat.read_back(chat.format_conversations(conversations)).withColumnRenamed("conversation", "conv_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited text, and its likeness to that and to the next document.

    The edited text ends in the beginning of the next document, which replaces
    the last quarter of the characters.
    """
    pairs = sketches.with_next_text(documents(spark, data_dir))
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    edited = pairs.withColumns({
        "n_chars": size.cast("long"),
        "edited": F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))})
    prints = edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                           sketches.compared("text", {"edited": F.col("edited"), "next": F.col("next_text")}).alias("found"))
    return prints.select("doc_id", "n_chars", "edited_sha256", F.lower(F.hex("found.own")).alias("fingerprint"),
                         F.lower(F.hex("found.edited")).alias("edited_fingerprint"),
                         F.col("found.share_edited").alias("near_edited"), F.col("found.share_next").alias("near_next"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text measures, whether they fail the basic rules, and whether the document is kept."""
    judged = line_rules.judge(documents(spark, data_dir).select("doc_id", "text", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document, by the checksum of its id, is kept out of all training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def language_model(docs: DataFrame) -> languages.Model:
    return languages.learn(docs.filter(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language its words are in, learned from the documents that are not held out."""
    docs = documents(spark, data_dir)
    found = languages.with_language(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability of good quality, learned from labelled documents that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").filter(~held_out())
    model = quality.learn(docs.withColumn("key", sample_key()).join(labels, "doc_id"), key="key")
    scored = quality.with_quality(docs, model, out="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of earlier documents, and a checksum of the others."""
    cut = passages.with_passages_removed(documents(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Per page of the ARC files under ``source``, read back from the WARC files written to ``target``: size, digest and type.

    The pages' HTTP headers carry their number as ``X-Page-Id``.
    """
    archives.convert(spark, source, target, key=archives.http_field("X-Page-Id").cast("long"))
    kind = F.col("fields")["warc-type"]
    response = kind == "response"
    return archives.read_warc(spark, target).filter(kind.isin("response", "revisit")).select(
        archives.http_field("X-Page-Id").cast("long").alias("page_id"),
        F.when(response, F.length("payload")).otherwise(F.col("fields")["x-payload-length"]).cast("long").alias("payload_bytes"),
        F.when(response, F.col("payload_digest")).otherwise(F.replace(F.col("fields")["warc-payload-digest"], F.lit("sha1:"), F.lit("")))
        .alias("payload_digest"),
        kind.alias("record_type"), F.col("fields")["x-refers-to-key"].cast("long").alias("refers_to"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable vector: its code, its error, the error of its label, and a checksum of the codebooks."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    coded, codebooks = vector_codes.with_codes(vectors)
    coded = stored(coded.select("vec_id", "label", "code", "error"), "vector-codes")
    return vector_codes.with_group_sums(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how its tokens under a byte-level and a piece vocabulary fit together."""
    found = alignment.align_tokenizers(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")

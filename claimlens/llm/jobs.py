"""Corpus jobs: each applies one operator of this subpackage to a whole table.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import decontamination, exact_dedup, language_id, main_text, manifest, mixing, pieces, quality, repeats, simhash, toxicity, url_rules, vector_codes
from claimlens.llm.sampling import remainder
from claimlens.llm.url_rules import Rule
from claimlens.sources.tables import read_table

#: Which sites' pages are wanted.
URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def language_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that was never learned from, on which accuracy can be measured.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(model, F.col("text")).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.cross_entropy", "r.rejected")


def exact_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays among texts equal but for white space."""
    found = exact_dedup.deduplicate(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles and its group within two differing bits."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, at most a fifth of its words edited."""
    return decontamination.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def pieces_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text that they decode to."""
    vocabulary = pieces.load_vocabulary()
    docs = read_table(spark, base_dir, "documents")
    ids = docs.select("doc_id", "text", pieces.encode(vocabulary, F.col("text")).alias("r")).select("doc_id", "text", "r.*")
    return ids.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def _by_labels(key: str = "doc_id") -> tuple[Column, Column]:
    """Whether a row is held out from learning, and whether labels of it may be learned from."""
    held_out = F.coalesce(remainder(key, 5) == 0, F.lit(False))
    return held_out, ~held_out


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels, and its offending sentences."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out, learned = _by_labels()
    model = toxicity.fit(docs, labels.where(learned))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("r"))
    return found.select("doc_id", "held_out", "r.score", (F.col("r.score") >= 0.5).cast("int").alias("predicted"), "r.sentences")


def verdicts_on_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's URL, and the rule that gave it."""
    return read_table(spark, base_dir, "pages").select("page_id", url_rules.judge(F.col("url"), URL_RULES).alias("r")).select("page_id", "r.*")


def quality_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labels.

    Text counts as good from 0.3 on: losing good text costs more than keeping some poor text.
    """
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out, learned = _by_labels()
    machine = quality.fit(docs, labels.where(learned))
    found = docs.select("doc_id", held_out.alias("held_out"), quality.quality(machine, F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def main_text_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's article without what stands around it."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses when strings of 50 bytes stay only where the smallest id has them."""
    return repeats.remove_repeats(read_table(spark, base_dir, "documents"), length=50)


def with_group_sum(rows: DataFrame, group: str, value: str, total: str, spread: int = 32) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``group``; null is a group.

    A group's rows are dealt to ``spread`` keys, each of which gets a copy of the sum, so that even a
    group of most rows is no single task's work.
    """
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total))
    sums = sums.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    dealt = rows.withColumn("_of", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    return dealt.join(sums, (F.col("_of") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group"))).drop("_group", "_part", "_of")


def codes_of_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding in 16 bytes, with its error and that of all embeddings of its label."""
    codes, codebooks = vector_codes.compress(read_table(spark, base_dir, "embeddings"), parts=16, entries=64, rounds=2)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error")
    return with_group_sum(codes, "label", "error", "label_error").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def mixture_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into a mixture whose sources weigh 1, 2 and 3 in turn."""
    documents, _ = mixing.mix(read_table(spark, base_dir, "documents"), weights=[1, 2, 3], most=3)
    return documents.select("doc_id", "size", "source_size", "target", "taken")


def manifest_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof in the table's manifest, and whether it still holds.

    A seventh of the documents, by hashed id, is checked with one more character counted than it has.
    """
    tampered = {"n_chars": F.col("n_chars") + 1}
    found = manifest.manifest(
        read_table(spark, base_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], tampered, remainder("doc_id", 7) == 0
    )
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", "").cast("binary"), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"),
    )

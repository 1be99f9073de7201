"""Jobs over a folder of tables: each applies one operator to every document.

Every job takes a ``SparkSession`` and a folder that holds ``documents.parquet``
(doc_id, text, lang, source, n_chars) and returns a DataFrame.  Two jobs also read
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm import alignment as AL
from monthcast.llm import byte_bpe as BPE
from monthcast.llm import decontamination as DEC
from monthcast.llm import hard_negatives as HN
from monthcast.llm import kd_shards as KD
from monthcast.llm import language_id as LID
from monthcast.llm import mixing as MX
from monthcast.llm import neighbours as NB
from monthcast.llm import phrases as PH
from monthcast.llm import quality as QR
from monthcast.llm import repeats as REP
from monthcast.llm import secrets as SEC
from monthcast.llm import simhash as SIM
from monthcast.llm import token_counts as TOK
from monthcast.llm.common import checkpointed, read_documents, read_table, word_count


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the quality rules, with the measures behind each verdict."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return QR.judge(docs).drop("text")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix at 150 percent of the corpus takes, at most two passes over a source."""
    docs = read_documents(spark, data_dir)
    sized = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    plan = checkpointed(MX.plan_mix(sized, MX.rotating_weights, budget_share=1.5, max_epochs=2))
    taken = MX.take(sized, MX.small(plan))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats") + F.col("extra")).alias("taken"), "source"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the documents into 24 shards of near-equal bytes that group sources and lengths."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_documents(spark, data_dir).select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dimensions = {"source": ["source", "text_crc32", "doc_id"], "length": ["size", "text_crc32", "doc_id"]}
    dealt = KD.kd_shards(checkpointed(docs), "size", dimensions, shards=24)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def encode_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document to token ids and decode them again; digests show that both are right."""
    ranks = BPE.load_ranks(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = read_documents(spark, data_dir).select("doc_id", BPE.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(BPE.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def held_out(doc_id) -> Column:
    """A fifth of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from four fifths of the labels."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = LID.fit(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", LID.identify(F.col("text"), model).alias("own")).select("doc_id", "held_out", "own.*")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document: counts by pattern, and all spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = docs.select("doc_id", SEC.find_secrets(F.col("text"), SEC.fit(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in SEC.KINDS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        listed("found").alias("spans"),
        F.size(F.filter("found", lambda s: s["confirmed"])).cast("long").alias("n_confirmed"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near-copies it belongs to."""
    grouped = SIM.group(read_documents(spark, data_dir).select("doc_id", "text"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def count_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """How many word pieces every document has, to size a training run without encoding it."""
    ranks = BPE.load_ranks(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", TOK.count_tokens(F.col("text"), ranks).alias("own")).select("doc_id", "own.*")


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edit of it, and compare both with the document that follows.

    The edit replaces the document's last third by the start of the next
    document: its fingerprint should stay near, the next document's should not.
    """

    def rows(pairs):
        before = None  # the fingerprint of the last pair's next document is not known yet, so each row waits for it
        out = []
        for doc_id, text, after in pairs:
            cut = len(text) - len(text) // 3
            edited = text[:cut] + after[: len(text) // 3]
            own, other = PH.fingerprints(text[:cut], [text[cut:], edited[cut:]])
            if before:
                out.append(finish(before, own if before["_next"] == text else PH.fingerprints(before["_next"], [""])[0]))
            before = {
                "doc_id": doc_id,
                "n_chars": len(text),
                "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                "fingerprint": own,
                "edited_fingerprint": other,
                "near_edited": PH.likeness(own, other),
                "_next": after,
            }
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema=arrow)
                out = []
        if before:
            out.append(finish(before, PH.fingerprints(before["_next"], [""])[0]))
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    def finish(row, following):
        del row["_next"]
        return row | {"near_next": PH.likeness(row["fingerprint"], following)}

    kinds = [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    kinds += [(n, pa.string()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    arrow = pa.schema(kinds + [("near_edited", pa.float64()), ("near_next", pa.float64())])
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return NB.with_following(read_documents(spark, data_dir).select("doc_id", "text"), rows, schema)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur elsewhere."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return REP.remove_repeats(docs).select("doc_id", "own.*")


def find_test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of ``benchmark`` items, how many of their words, and of which items."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = DEC.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, rows of another label that come close to its best rows of the same label.

    A seventh of the labels is changed first, as wrong labels are what makes
    hard negatives hard.  Components are rounded down to 256ths.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = read_table(spark, data_dir, "embeddings").where(F.forall("embedding", finite))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = vectors.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    return HN.mine(rows, F.col("id") % 100 == 0)


def align_tokenizers(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer correspond in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = AL.load_tokenizers(spark, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return AL.align_tokenizers(read_documents(spark, data_dir), files)

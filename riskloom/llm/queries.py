"""Run each corpus operator with production parameters on a directory of `documents`, `labels` and `embeddings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    fuzzy_lines,
    language,
    mixing,
    packing,
    personal_data,
    simhash,
    token_store,
    toxicity,
)
from riskloom.llm.quantised_search import nearest_by_cosine
from riskloom.llm.threshold_search import top_inner_products
from riskloom.llm.tokens import (
    token_ids_crc32,
    build_text_encoder,
    resolve_tokenizer_path,
)
from riskloom.scratch import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_END_ID = 0
SEQUENCE_LENGTH = 2048
QUERY_STRIDE = 50


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix sized at 150% of the corpus, capped at two epochs per source."""
    mix = mixing.count_copies(
        _read_table(spark, sf_dir, "documents"),
        mixing.round_robin_weights(SOURCE_WEIGHTS),
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents; the rest are marked `held_out`."""
    documents = _read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    pieces = language.load_letter_pieces(resolve_tokenizer_path(LANGUAGE_VOCABULARY))
    model = language.fit_language_model(documents.filter(~F.col("held_out")), pieces)
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    encode = build_text_encoder(spark, resolve_tokenizer_path(TOKENIZER), STORE_END_ID)
    token_store.write_token_store(
        _read_table(spark, sf_dir, "documents"),
        path,
        encode,
        metadata=["source", "lang"],
    )
    documents = token_store.read_token_store(spark, path)
    return documents.select(
        "doc_id", "start", "n_tokens", token_ids_crc32("token_ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a hash of its entity spans, and all entity and term spans."""

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    documents = _read_table(spark, sf_dir, "documents")
    kinds = [kind.name for kind in personal_data.ENTITY_KINDS]
    return personal_data.sanitise(
        documents, personal_data.find_disclosing_terms(documents)
    ).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group, linked by Hamming distance <= 3."""
    groups = simhash.find_near_duplicate_groups(
        _read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def highest_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product at a resolution of 1/256."""
    vectors = _read_table(spark, sf_dir, "embeddings")
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, k=5, scale=256
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th vector, find the top 5 other vectors by cosine similarity."""
    vectors = _read_table(spark, sf_dir, "embeddings")
    return nearest_by_cosine(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, k=5
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of earlier lines in the corpus."""
    return fuzzy_lines.remove_repeated_lines(
        _read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels for 80% of the ids; the rest are marked `held_out`."""
    documents = _read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity(
        documents, _read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece when packed into 2,048-token sequences."""
    return build_packing_plan(_read_table(spark, sf_dir, "documents"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Split documents into pieces and assign them to sequences, returning checksums instead of token ids."""
    encode = build_text_encoder(
        documents.sparkSession, resolve_tokenizer_path(TOKENIZER), PACKING_END_ID
    )
    return packing.pack_pieces(
        packing.split_into_pieces(documents, encode, SEQUENCE_LENGTH, keep_ids=False),
        SEQUENCE_LENGTH,
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)

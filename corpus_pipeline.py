"""Turn raw documents into token ids: filter by language, drop near duplicates, redact PII, mix sources, tokenize.

Every stage takes the session, the previous stage's output and the input folder. All but the last
return ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; other columns are dropped. Texts are
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.llm.jaccard_join import JaccardJoin
from bathecast.llm.language_id import fit_languages, identify_languages
from bathecast.llm.mixing import assign_cyclic_weights, mix_sources
from bathecast.llm.personal_data import find_pii_spans, redact
from bathecast.llm.piece_coding import SentencePieceCodec
from bathecast.llm.queries import SOURCE_WEIGHTS, read_table
from bathecast.sources.filesystem import create_temporary_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.8
# A text's per-byte cross-entropy may be up to twice that of its language's training texts.
MIN_LANGUAGE_FIT = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents, and keep documents whose language is confidently identified.

    A text must be far likelier in one language than in the others and fit that model, which excludes gibberish and
    unseen languages. Ties, null texts and texts without letters are dropped. A null ``lang`` is filled with the
    prediction. Duplicate rows are kept or dropped together. Raises ValueError if there are texts but none is labelled.
    """
    models = fit_languages(docs)
    if not models.languages and not docs.dropna(subset="text").isEmpty():
        raise ValueError(
            "No document has both a text and a lang, so no language can be learnt."
        )
    scored_df = identify_languages(docs.select(*COLUMNS), models)
    filtered_df = scored_df.filter(
        (F.col("score") >= MIN_LANGUAGE_SCORE) & (F.col("fit") >= MIN_LANGUAGE_FIT)
    )
    return filtered_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, ordered by id (nulls last), then by text.

    Identical rows are reduced to one. Null texts and texts without words match nothing, so they are all kept.
    """
    return JaccardJoin(docs.select(*COLUMNS)).deduplicated()


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``.

    Every row is kept and masked independently, so duplicate rows stay identical. A null text stays null.
    """
    masked_df = docs.select(*COLUMNS).withColumn(
        "text", redact("text", find_pii_spans("text"))
    )
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, so that word counts per source follow the source weights.

    Null counts as a source. A seeded hash of the id breaks ties between documents of equal length, so reruns are
    deterministic. Duplicate rows are counted and sampled as separate documents. Texts are never truncated.
    """
    mixed_df = mix_sources(
        docs.select(*COLUMNS), assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return mixed_df.select(
        *COLUMNS, F.explode(F.array_repeat(F.lit(True), "copies"))
    ).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ``ids``, token count, and whether the ids decode back to its text.

    A null text has no ids. Rows are encoded independently, so duplicates are preserved. When merges tie, the
    leftmost is applied first.
    """
    encoded_df = docs.select(*COLUMNS).withColumn(
        "coded", SentencePieceCodec().round_trip("text")
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = create_temporary_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs

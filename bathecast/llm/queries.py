"""Named queries, each applying one corpus operator to a full table in the input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bathecast.llm.expressions import word_count
from bathecast.llm.jaccard_join import JaccardJoin
from bathecast.llm.language_id import fit_languages, identify_languages
from bathecast.llm.lm_scoring import cross_entropy_difference
from bathecast.llm.mixing import assign_cyclic_weights, mix_sources
from bathecast.llm.one_bit_search import OneBitIndex
from bathecast.llm.personal_data import CORE_RECOGNIZERS, find_pii_spans
from bathecast.llm.piece_coding import SentencePieceCodec
from bathecast.llm.sharding import ShardMapStore, SlottedRecords
from bathecast.llm.source_divergence import SourceDivergence
from bathecast.llm.tables import alias_columns
from bathecast.llm.url_filter import Rule, filter_urls, extract_path
from bathecast.llm.vector_search import build_va_file_index, to_fixed_point, top_k
from bathecast.runtime import checkpoint
from bathecast.sources.filesystem import create_temporary_folder

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a ``shard`` (one of 16, balanced by bytes) and a position within it (``slot``)."""
    text = F.coalesce("text", F.lit(""))
    text_stats = alias_columns(
        size=F.octet_length(text).cast("long") + 1, text_crc32=F.crc32(text)
    )
    records = checkpoint(
        read_table(spark, folder, "documents").select("doc_id", *text_stats)
    )
    slotted = SlottedRecords(records, ["doc_id", "text_crc32"], F.col("size"))
    layout = ShardMapStore(spark, create_temporary_folder(spark)).rebalance(
        slotted.slot_bytes, slotted.slot_rows, SHARDS
    )
    return slotted.assigned(layout).select(
        *records.columns,
        *alias_columns(
            law=F.lit("bytes"),
            shard=F.col("shard"),
            slot=F.col("position"),
            grown_shard=F.lit(None).cast("int"),
        ),
        *alias_columns(
            virtual_slot=F.col("virtual_slot"), map_version=F.lit(layout.version)
        ),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM places
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product, with vectors quantized to 1/1024."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", to_fixed_point("embedding").alias("vector")
    )
    return top_k(
        build_va_file_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core PII kinds."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    document_spans = read_table(spark, folder, "documents").select(
        "doc_id", find_pii_spans("text").alias("found")
    )
    return document_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        *alias_columns(
            base_sha256=F.sha2(format_spans(filter_spans(*core_kinds)), 256),
            spans=format_spans(F.col("found")),
        ),
    )


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    tokenized = read_table(spark, folder, "documents").select(
        "doc_id", SentencePieceCodec().round_trip("text").alias("coded")
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document by cross-entropy difference against the documents labelled high-quality and non-toxic."""
    reference_labels = read_table(spark, folder, "labels").filter(
        (F.col("quality") == 1) & (F.col("toxic") == 0)
    )
    return cross_entropy_difference(
        read_table(spark, folder, "documents"), reference_labels
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are excluded from training (``held_out``)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    models = fit_languages(documents.filter(~F.col("held_out")))
    return identify_languages(documents, models).drop("text", "lang", "fit")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words ``taken`` from each document for a corpus-sized mixture with cyclic source weights 5, 2, 1."""
    documents = read_table(spark, folder, "documents")
    sizes = checkpoint(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), F.col("size")
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's reputation.

    The trailing number in a page's URL path is its document id. A page is considered bad if that
    document is labelled toxic or low-quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        extract_path("url"), r"/([0-9]+)(\.html|/)?\z", 1
    ).try_cast("long")
    is_bad = F.max((F.col("quality") == 0) | (F.col("toxic") == 1))
    labels = checkpoint(
        read_table(spark, folder, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("is_bad"))
    )
    labelled_urls = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    return filter_urls(pages, labelled_urls, URL_RULES).drop("url")


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 5 neighbours of every 50th embedding by cosine similarity, using one-bit codes."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.col("embedding").alias("vector")
    )
    return OneBitIndex.build(vectors).nearest(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, return each source's distance to the others (``pair``) and its top 50 overused terms (``term``)."""
    divergence = SourceDivergence(read_table(spark, folder, "documents"))
    pairs = divergence.distances().selectExpr(
        "*", "'pair' AS part", "other_source AS item", "distance AS value"
    )
    terms = divergence.overused_terms().selectExpr(
        "*", "'term' AS part", "term AS item", "excess AS value"
    )
    return pairs.unionByName(terms, allowMissingColumns=True).select(
        "lang", "source", "part", "item", "value", "rank"
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH
texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
terms AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM terms GROUP BY ALL HAVING count(DISTINCT document) >= 30),
languages AS (SELECT lang, term, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q FROM kept),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, q, count(document)::HUGEINT AS n
    FROM sources JOIN languages USING (lang) LEFT JOIN terms USING (lang, source, term)
    GROUP BY ALL
),
shares AS (SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counts),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
),
pairs AS (
    SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 50
"""

"""Labelled training data for the secret scanner: random keys and human-readable identifiers."""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.frames import bounded_sample, column, clean_text_column

# Common key alphabets: hex, base32, base36, base62 and base64.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_letters,
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
)

# Words that are common in identifiers and paths, for corpora that contain little code.
_CODE_WORDS = """
abstract access account adapter address api application array async auth backup base batch buffer
builder cache callback channel check class client column command component config connection
container content context controller count create data database default delete descriptor device
directory document download element encoding engine environment error event exception executor
export factory field file filter format framework function gateway get group handler header helper
http image implementation include index initialize input instance interface internal item java job
json key layout length library link list listener load local lock logger manager map maximum message
method middleware model module name network node number object option output package parameter
parser path policy process project properties provider proxy public python query queue read registry
repository request resource response result schema security serializer server service session set
settings size socket source status storage stream string system table task template test thread
timeout token transaction type update user utils validate value version view widget window workflow
wrapper write xml zone
"""


def generate_random_keys(spark: SparkSession, count: int = 7_000) -> DataFrame:
    """Generate pseudo-random 32-character strings as ``value``, with ``is_random`` true."""
    row_id = F.col("id")
    alphabet = _pick(F.array(*map(F.lit, _KEY_ALPHABETS)), row_id)
    indices = F.sequence(F.lit(1), F.lit(32))
    chars = F.transform(
        indices,
        lambda n: F.substring(
            alphabet, F.pmod(F.hash(row_id, n), F.length(alphabet)) + 1, 1
        ),
    )
    value = F.array_join(chars, "").alias("value")
    return spark.range(count).select(value, F.lit(True).alias("is_random"))


def generate_code_identifiers(spark: SparkSession, count: int = 20_000) -> DataFrame:
    """Generate identifiers from common programming words, with ``is_random`` false."""
    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS.split())), " ")
    words = F.array(*(_pick(vocabulary, F.hash("id", F.lit(n))) for n in range(4)))
    return _format_identifiers(spark.range(count).select(words.alias("words")))


def generate_corpus_identifiers(
    docs: DataFrame,
    max_docs: int = 300,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Generate identifiers from words in up to ``max_docs`` documents, with ``is_random`` false.

    These samples let the scanner learn the spelling patterns of the corpus's languages.
    """
    texts = docs.select(column(id_col), clean_text_column(text_col)).toDF("id", "text")
    sampled_ids = bounded_sample(texts.select("id"), "id", max_docs)
    sampled = texts.join(F.broadcast(sampled_ids), "id", "left_semi")
    phrases = F.regexp_extract_all(
        F.lower("text"), F.lit("(?:[a-z]++[^a-z]*+){1,4}"), 0
    )
    words = F.regexp_extract_all("phrase", F.lit("[a-z]+"), 0).alias("words")
    return _format_identifiers(
        sampled.select(F.explode(phrases).alias("phrase")).select(words)
    )


def build_labelled_samples(docs: DataFrame, **columns: str) -> DataFrame:
    """Union random keys, code identifiers and corpus identifiers into one training set.

    ``columns`` are forwarded to :func:`generate_corpus_identifiers`.
    """
    spark = docs.sparkSession
    negatives = generate_code_identifiers(spark).union(
        generate_corpus_identifiers(docs, **columns)
    )
    return generate_random_keys(spark).union(negatives)


def _pick(choices: Column, index: Column) -> Column:
    return F.get(choices, F.pmod(index, F.size(choices)).cast("int"))


def _format_identifiers(phrases: DataFrame) -> DataFrame:
    """Format each ``words`` array in a common naming style, adding a number to about a quarter."""
    words = F.col("words")
    pascal_case = F.array_join(F.transform(words, F.initcap), "")
    styles = F.array(
        pascal_case,
        F.concat(F.lit("get"), pascal_case),
        *(F.array_join(words, sep) for sep in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, sep)) for sep in ("", "_")),
    )
    style_hash, suffix_hash, sep, size_hash = (
        F.hash(words, F.lit(n)) for n in range(4)
    )
    number = F.right(
        F.abs(F.hash(words).cast("bigint")).cast("string"),
        F.pmod(size_hash, F.lit(8)) + 1,
    )
    sep = _pick(F.array(*map(F.lit, ("", "_", "-", "/"))), sep)
    suffix = F.when(
        F.pmod(suffix_hash, F.lit(4)) == 0, F.concat(sep, number, sep, words[0])
    )
    value = F.concat_ws("", _pick(styles, style_hash), suffix).alias("value")
    return phrases.select(value, F.lit(False).alias("is_random"))

"""Secret detection using known patterns and a randomness score, evaluated entirely in the JVM.

Two first-order character Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A candidate is flagged as a secret if it is much more likely under the random model.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.expressions import (
    extract_matches,
    let,
    extract_match_spans,
    sanitize_text,
)
from starhouse.llm.sampling import bounded_sample

# Known secret patterns: an assignment to a credential-like name, a cloud access key ID, and a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_PATTERN = r"[0-9a-f]{32,}"

KNOWN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
NUM_STATES = (
    len(ALPHABET) + 1
)  # state 0 is the start of a string, or any character outside ALPHABET
UNIFORM_SMOOTHING_WEIGHT = (
    0.05  # mixed into each model so that no single transition dominates the score
)

PLAIN_WORD_PATTERN = r"\b[A-Za-z]{1,30}\b"

# Words common in source code identifiers, which a prose corpus may lack.
CODE_WORDS = """
abstract access account action adapter address all application array async attribute authentication base batch bean
block body buffer build button by cache call callback change channel check child class click client code column
command component config connection container content context controller convert count create current data database
debug default delete dependency directory display document download element empty enable engine entry environment
error event exception execute expected export factory field file filter find first format frame from function get
global group handler header helper http id image implementation import index info initialize input instance
interface internal invalid item job json key layout length library limit line list listener load local lock logger
manager map max memory message method model module name network new next node number object of offset on open
option output package page parameter parse path point pool post process project property provider proxy public
query queue read remove request resource response result row run schema search security select server service
session set settings single size source start state status stream string system table target task test text thread
time timeout to type update url user util valid value version view widget window with worker wrapper write
""".split()


def _transition_indices(value: Column) -> Column:
    """Return each character's (previous state, current state) index in the flattened transition matrix."""

    def to_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * NUM_STATES
            + state,
        )

    return let(
        F.transform(F.split(value, ""), lambda char: F.instr(F.lit(ALPHABET), char)),
        to_transitions,
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Fit on the transition counts in ``samples``, which has a string ``value`` and a boolean label ``is_random``.

        Rows with a null or an empty value are ignored. States with no observed outgoing transitions get a uniform
        distribution, so with no samples every string scores zero. Only ``NUM_STATES ** 2`` rows are collected.
        """

        def log_probability(count_col: str) -> Column:
            outgoing_count = F.expr(
                f"sum({count_col}) OVER (PARTITION BY transition div {NUM_STATES})"
            )
            probability = (F.col(count_col) + 1 / NUM_STATES) / (outgoing_count + 1)
            return F.log(
                (1 - UNIFORM_SMOOTHING_WEIGHT) * probability
                + UNIFORM_SMOOTHING_WEIGHT / NUM_STATES
            )

        observed_transitions = samples.where("value <> ''").select(
            F.explode(_transition_indices(F.col("value"))), "is_random"
        )
        all_transitions = samples.sparkSession.range(NUM_STATES**2).select(
            "id", F.lit(None).cast("boolean")
        )
        counts = (
            observed_transitions.union(all_transitions)
            .toDF("transition", "is_random")
            .groupBy("transition")
            .agg(
                F.count_if("is_random").alias("random"),
                F.count_if(~F.col("is_random")).alias("ordinary"),
            )
        )
        ratios = counts.select(
            "transition",
            F.round(log_probability("random") - log_probability("ordinary"), 3),
        )
        return cls(tuple(ratio for _, ratio in sorted(ratios.collect())))

    def score(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio, which is positive if it is more likely random than ordinary."""
        lookup = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )
        return F.aggregate(
            _transition_indices(value),
            F.lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def _generate_identifiers(words: Column, hash_value: Column) -> Column:
    """Join lowercase words into one identifier per common naming convention."""
    title = F.initcap(F.array_join(words, " "))
    snake = F.array_join(words, "_")
    pascal = F.replace(title, F.lit(" "), F.lit(""))
    suffix = (
        F.when(hash_value % 3 == 0, 1990 + F.pmod(hash_value, 40))
        .otherwise(F.pmod(hash_value, 20))
        .cast("string")
    )
    return F.array(
        *[F.array_join(words, separator) for separator in ("", "_", "-", "/")],
        F.upper(snake),
        pascal,
        F.replace(title, F.lit(" "), F.lit("-")),
        F.when(hash_value % 2 == 0, F.concat(pascal, suffix)).otherwise(
            F.concat_ws("_", snake, suffix)
        ),
    )


def _generate_random_strings(seed: Column) -> Column:
    """Return the SHA-256 digest of ``seed`` in each of the encodings commonly used for keys and tokens."""
    digest = F.sha2(seed, 256)
    encoded = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    alphanumeric = F.translate(encoded, "+/", "")
    hex_halves = [F.substring(digest, 1, 32), F.upper(F.substring(digest, 33, 32))]
    return F.array(
        *hex_halves,
        encoded,
        F.translate(encoded, "+/", "-_"),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )


def generate_labelled_samples(
    docs: DataFrame, sampled_documents: int = 200, phrases_per_document: int = 20
) -> DataFrame:
    """Generate synthetic training data for :meth:`RandomnessModel.train` when no hand-labelled samples exist.

    Ordinary samples are identifiers built from three-word phrases, drawn equally from a corpus sample and from
    ``CODE_WORDS``. Random samples are digests of the same phrases.
    """

    def sample_phrases(vocabulary: Column) -> Column:
        def build_phrase(phrase_idx: Column) -> Column:
            hashes = [F.xxhash64("draw", phrase_idx, F.lit(i)) for i in range(3)]
            return F.array(
                *[
                    F.lower(vocabulary[F.pmod(h, F.size(vocabulary)).cast("int")])
                    for h in hashes
                ]
            )

        return F.when(
            F.size(vocabulary) > 0,
            F.transform(
                F.sequence(F.lit(1), F.lit(phrases_per_document)), build_phrase
            ),
        )

    texts = docs.select(sanitize_text().alias("text"), F.xxhash64("text").alias("draw"))
    vocabularies = F.array(
        extract_matches(F.col("text"), PLAIN_WORD_PATTERN),
        F.split(F.lit(" ".join(CODE_WORDS)), " "),
    )
    phrases = (
        bounded_sample(texts, F.col("draw"), sampled_documents)
        .select("draw", F.explode(vocabularies).alias("vocabulary"))
        .select(F.explode(sample_phrases(F.col("vocabulary"))).alias("words"))
    )
    words = F.col("words")
    identifiers = _generate_identifiers(words, F.xxhash64(words))
    random_strings = _generate_random_strings(F.array_join(words, " "))
    samples = phrases.select(
        F.stack(F.lit(2), identifiers, F.lit(False), random_strings, F.lit(True)).alias(
            "values", "is_random"
        )
    )
    return samples.select(F.explode("values").alias("value"), "is_random")


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    threshold: float = 8.0,
) -> DataFrame:
    """Add ``secrets``: an array of structs with ``kind``, ``start`` and exclusive ``end``, measured in code points.

    Each of the ``KNOWN_KINDS`` is matched independently, leftmost first and without overlaps. A run of at least
    ``min_length`` ``ALPHABET`` characters that contains a letter is flagged as ``random`` if ``model`` scores it above
    ``threshold``. Spans of different kinds may overlap. They are sorted by start, then by kind in the order above.

    Null or empty text yields no secrets. Rows are scanned independently, so duplicates are kept; other columns pass
    through unless overwritten.
    """
    text = sanitize_text()

    def has_min_value_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def looks_random(match: Column) -> Column:
        return match["value"].rlike("[A-Za-z]") & (
            model.score(match["value"]) > threshold
        )

    def to_ranked_spans(matches: Column, rank: int) -> Column:
        return F.transform(
            matches,
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(rank).alias("rank"),
                m["end"].alias("end"),
            ),
        )

    def label_span(span: Column) -> Column:
        kind = F.lit([*KNOWN_KINDS, RANDOM_KIND])[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    matches_by_kind = [
        F.filter(extract_match_spans(text, ASSIGNMENT_PATTERN), has_min_value_length),
        extract_match_spans(text, ACCESS_KEY_PATTERN),
        extract_match_spans(text, HEX_PATTERN),
        F.filter(
            extract_match_spans(text, f"[{ALPHABET}]{{{min_length},}}"), looks_random
        ),
    ]
    spans = F.sort_array(
        F.concat(
            *[
                to_ranked_spans(matches, rank)
                for rank, matches in enumerate(matches_by_kind)
            ]
        )
    )
    return docs.withColumn("secrets", F.transform(spans, label_span))

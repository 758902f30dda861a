"""Predict the kitchen station from an item name, for items that the keyword rules miss or misroute."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from ticketrail.functions.reuse import let
from ticketrail.models import convergence
from ticketrail.operators.joins import lookup_join
from ticketrail.operators.ranking import descending
from ticketrail.operators.stations import DEFAULT_STATION, WORD
from ticketrail.sources.scratch import checkpoint

# Number of feature hashing buckets. Hashing bounds the model size without dropping any terms.
TERM_BUCKETS = 2**18

# MLlib collects all weights to the driver on every iteration, so it only fits this many of the most
# frequent terms. The remaining weights are fitted separately and stored in a DataFrame.
COMMON_TERMS = 2**14

PENALTY = 1e-4
TOLERANCE = 1e-3

HOLD_OUT_EVERY = 5


def get_majority_stations(lines: DataFrame) -> DataFrame:
    """Return the most frequent station for each item name, breaking ties by ascending station name."""
    named_lines = lines.where(col("item_name").isNotNull())
    counts = named_lines.groupBy("item_name", "kitchen_station").agg(
        count("*").alias("lines")
    )
    majority_station = F.min(struct(descending("lines"), "kitchen_station"))[
        "kitchen_station"
    ]
    return counts.groupBy("item_name").agg(majority_station.alias("recorded_station"))


def _extract_terms(name: Column) -> Column:
    """Return the hash buckets of the words in a name, plus their prefixes and suffixes for typo tolerance.

    An empty term is always added so that the vocabulary is non-empty even if no name contains a letter.
    """

    def hash_words_and_affixes(words: Column) -> Column:
        prefixes = transform(
            words, lambda word: concat(substring(word, 1, 4), lit("-"))
        )
        suffixes = transform(
            words, lambda word: concat(lit("-"), substring(word, -4, 4))
        )
        terms = concat(words, prefixes, suffixes, lit([""]))
        return transform(
            terms, lambda term: pmod(xxhash64(term), lit(TERM_BUCKETS)).cast("string")
        )

    return let(regexp_extract_all(lower(name), lit(WORD), 0), hash_words_and_affixes)


def _find_common_terms(examples: DataFrame) -> list[str]:
    """Return the top ``COMMON_TERMS`` terms by document frequency, breaking ties by ascending term."""
    counts = (
        examples.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    return [
        row.term
        for row in counts.orderBy(descending("count"), "term")
        .limit(COMMON_TERMS)
        .collect()
    ]


def _common_term_scores(num_stations: int) -> Column:
    """Return the raw per-station scores from the common terms, for rows transformed by the model."""
    return F.slice(vector_to_array("rawPrediction"), 1, num_stations)


def _sum_arrays(column: str, num_stations: int) -> Column:
    """Return an aggregate expression that sums per-station arrays element-wise."""
    return array(*[F.sum(col(column)[station]) for station in range(num_stations)])


def _add_arrays(one: Column | str, other: Column | str) -> Column:
    return zip_with(one, other, lambda left, right: left + right)


def _fit_rare_terms(
    scored: DataFrame, num_stations: int, mean_loss: float
) -> DataFrame:
    """Fit ``weights`` for each rare ``term`` on the same regularised loss, with the common-term weights fixed.

    ``mean_loss`` is the common-term model's loss. Fitting stops once a step's relative gain is at most ``TOLERANCE``.
    """
    num_examples = scored.count()
    examples = scored.withColumns(
        {
            "example": monotonically_increasing_id(),
            "scores": _common_term_scores(num_stations),
        }
    )
    example_terms = checkpoint(
        examples.select("example", "label", "scores", _explode_rare_terms())
    )
    weights = (
        example_terms.select("term")
        .distinct()
        .withColumn("weights", array_repeat(lit(0.0), num_stations))
    )
    for iteration in range(1, convergence.MAX_ITERATIONS + 1):
        weights = checkpoint(
            _gradient_step(
                example_terms,
                weights.select("term", "weights"),
                num_stations,
                PENALTY * num_examples,
            )
        )
        if (
            weights.agg(F.sum("gain")).first()[0] or 0
        ) <= TOLERANCE * mean_loss * num_examples:
            break
    convergence.warn_if_not_converged(
        "the fit of the station classifier's rare terms", iteration
    )
    return weights.select("term", "weights")


def _explode_rare_terms() -> Column:
    return explode(array_distinct("rare_terms")).alias("term")


def _gradient_step(
    example_terms: DataFrame, weights: DataFrame, num_stations: int, penalty: float
) -> DataFrame:
    """Return each term's weights after one gradient step, with ``gain``, a lower bound on its loss reduction.

    An example's loss curvature is at most half its number of rare terms, so steps scaled by this bound never overshoot.
    """
    examples = example_terms.join(weights, "term").groupBy("example", "label", "scores")
    examples = examples.agg(
        collect_list("term").alias("rare_terms"),
        _sum_arrays("weights", num_stations).alias("weights"),
    )
    examples = examples.withColumn("scores", _add_arrays("scores", "weights"))
    examples = examples.withColumn(
        "odds", transform("scores", lambda score: exp(score - array_max("scores")))
    )
    examples = examples.withColumn(
        "total", aggregate("odds", lit(0.0), lambda acc, odds: acc + odds)
    )
    errors = transform(
        "odds",
        lambda odds, station: (col("label") == station).cast("int")
        - odds / col("total"),
    )
    terms = (
        examples.withColumns({"errors": errors, "curvature": size("rare_terms") / 2})
        .select("errors", "curvature", _explode_rare_terms())
        .groupBy("term")
        .agg(
            _sum_arrays("errors", num_stations).alias("errors"),
            (F.sum("curvature") + penalty).alias("curvature"),
        )
    )
    steps = zip_with(
        "errors",
        "weights",
        lambda error, weight: (error - penalty * weight) / col("curvature"),
    )
    gain = (
        aggregate(steps, lit(0.0), lambda acc, step: acc + step * step)
        * col("curvature")
        / 2
    )
    return terms.join(weights, "term").select(
        "term", _add_arrays("weights", steps).alias("weights"), gain.alias("gain")
    )


@dataclass(frozen=True)
class StationClassifier:
    """Multinomial logistic regression on item name terms; ``model`` is None with fewer than two stations.

    ``model`` holds the common-term weights, and ``rare_weights`` holds the weights of any remaining terms.
    """

    stations: list[str]
    model: PipelineModel | None = None
    rare_weights: DataFrame | None = None

    @classmethod
    def fit(cls, labelled_items: DataFrame) -> "StationClassifier":
        """Train a classifier on rows of ``item_name`` and ``recorded_station``."""
        # "keep" adds an unused class. Without it, Spark would fit two stations as a binary model, which
        # retains a reference to its session and cannot be serialised for tasks.
        label_indexer = StringIndexer(
            inputCol="recorded_station",
            outputCol="label",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ).fit(labelled_items)
        if len(label_indexer.labels) < 2:
            return cls(label_indexer.labels or [DEFAULT_STATION])
        # Deduplicate names that differ only in case, spacing or punctuation.
        deduplicated = labelled_items.select(
            _extract_terms(col("item_name")).alias("terms"), "recorded_station"
        ).distinct()
        examples = checkpoint(label_indexer.transform(deduplicated))
        common_terms = _find_common_terms(examples)
        stages = [
            CountVectorizerModel.from_vocabulary(
                common_terms, inputCol="terms", outputCol="features", binary=True
            ),
            StopWordsRemover(
                inputCol="terms",
                outputCol="rare_terms",
                stopWords=common_terms,
                caseSensitive=True,
            ),
            LogisticRegression(
                family="multinomial",
                regParam=PENALTY,
                standardization=False,
                tol=TOLERANCE,
                maxIter=convergence.MAX_ITERATIONS,
            ),
        ]
        model = Pipeline(stages=stages).fit(examples)
        summary = model.stages[-1].summary
        convergence.warn_if_not_converged(
            "the station classifier", summary.totalIterations
        )
        if len(common_terms) < COMMON_TERMS:
            return cls(label_indexer.labels, model)
        rare_weights = _fit_rare_terms(
            model.transform(examples),
            len(label_indexer.labels),
            summary.objectiveHistory[-1],
        )
        return cls(label_indexer.labels, model, rare_weights)

    def predict(self, items: DataFrame) -> DataFrame:
        """Add the ``predicted_station`` for each row's ``item_name``."""
        if self.model is None:
            return items.withColumn("predicted_station", lit(self.stations[0]))
        scored = self.model.transform(
            items.withColumn("terms", _extract_terms(coalesce("item_name", lit(""))))
        )
        if self.rare_weights is not None:
            scored = self._with_rare_terms(scored)
        station = get(lit(self.stations), col("prediction").cast("int"))
        return scored.select(*items.columns, station.alias("predicted_station"))

    def _with_rare_terms(self, scored: DataFrame) -> DataFrame:
        """Recompute ``prediction`` from the combined scores of the common and rare terms."""
        num_stations = len(self.stations)
        term_weights = (
            scored.select("item_name", _explode_rare_terms())
            .distinct()
            .join(self.rare_weights, "term")
        )
        rare_scores = term_weights.groupBy("item_name").agg(
            _sum_arrays("weights", num_stations).alias("rare_scores")
        )
        best_index = let(
            _add_arrays(_common_term_scores(num_stations), "rare_scores"),
            lambda scores: array_position(scores, array_max(scores)) - 1,
        )
        return lookup_join(scored, rare_scores, ["item_name"]).withColumn(
            "prediction", coalesce(best_index, "prediction")
        )


def evaluate_routing(lines: DataFrame) -> DataFrame:
    """Return each item name's recorded and predicted station, training on the names that are not ``held_out``.

    The holdout split is based on name length, which keeps all case variants of a name in the same split.
    """
    labelled_items = checkpoint(
        get_majority_stations(lines).withColumn(
            "held_out", length("item_name") % HOLD_OUT_EVERY == 0
        )
    )
    return StationClassifier.fit(labelled_items.where(~col("held_out"))).predict(
        labelled_items
    )

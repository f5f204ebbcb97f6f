"""Sentiment scoring of post and comment text.

A scorer adds two columns to a DataFrame: ``sentiment_label`` ('negative',
'neutral' or 'positive', null when scoring failed) and ``sentiment_error``
(why it failed, null otherwise).  Any object with a ``score(df, text_col)``
method can be passed where a scorer is expected; four are provided:

* ``WordWeightScorer`` adds up learned weights of words and word pairs with
  built-in array functions, so it stays inside the JVM.  Jobs learn one from
  the emotion texts beside their input (see ``learning.learn_word_weights``);
* ``LexiconScorer`` counts positive and negative words of fixed lists, for
  where there are no labelled texts;
* ``ModelScorer`` applies a fitted MLlib ``PipelineModel`` whose prediction
  is a class code (0 negative, 1 neutral, 2 positive);
* ``BatchFunctionScorer`` calls a Python function once per Arrow batch of
  texts, for models that only exist as Python code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = ["negative", "neutral", "positive"]
# Class code of each label: negative 0, neutral 1, positive 2.
LABEL_CODES = {"negative": 0, "neutral": 1, "positive": 2}

# Default lexicon: common English words that carry a clear positive tone.
POSITIVE_WORDS = [
    "good", "great", "love", "loved", "lovely", "like", "liked", "awesome", "amazing",
    "excellent", "happy", "glad", "nice", "best", "better", "wonderful", "fantastic",
    "beautiful", "fun", "enjoy", "enjoyed", "thanks", "thank", "helpful", "cool",
    "perfect", "brilliant", "favorite", "interesting", "win", "agree", "recommend",
    "excited", "exciting", "proud", "hope", "grateful", "kind", "sweet", "wow",
    "impressive", "useful", "easy", "congrats", "yay", "cute", "funny", "safe",
]
# Default lexicon: common English words that carry a clear negative tone.
NEGATIVE_WORDS = [
    "bad", "worse", "worst", "hate", "hated", "awful", "terrible", "horrible", "sad",
    "angry", "annoying", "annoyed", "gross", "useless", "stupid", "boring", "ugly",
    "wrong", "fail", "failed", "broken", "disappointed", "disappointing", "scary",
    "afraid", "fear", "poor", "sucks", "waste", "hurt", "sick", "worried", "mad",
    "dumb", "disgusting", "ridiculous", "toxic", "crap", "unfortunately", "lonely",
    "pain", "cry", "lost", "problem", "rude", "fake", "trash", "nasty",
]


def label_code(label: Column) -> Column:
    """Class code (BIGINT) of a label column; null for null or unknown labels."""
    expr = F.lit(None).cast("bigint")
    for name, code in reversed(list(LABEL_CODES.items())):
        expr = F.when(label == F.lit(name), F.lit(code).cast("bigint")).otherwise(expr)
    return expr


def code_label(code: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, value in reversed(list(LABEL_CODES.items())):
        expr = F.when(code == F.lit(value), F.lit(name)).otherwise(expr)
    return expr


def words(text: Column) -> Column:
    """Lower-cased runs of letters (any script) and apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}']+"), 0)


class LexiconScorer:
    """Label by the balance of distinct positive and negative lexicon words."""

    def __init__(self, positive: list[str] | None = None, negative: list[str] | None = None):
        self.positive = positive or POSITIVE_WORDS
        self.negative = negative or NEGATIVE_WORDS

    def label(self, text: Column) -> Column:
        tokens = words(text)
        pos = F.size(F.array_intersect(tokens, F.array(*[F.lit(w) for w in self.positive])))
        neg = F.size(F.array_intersect(tokens, F.array(*[F.lit(w) for w in self.negative])))
        balance = pos - neg
        return (
            F.when(text.isNull(), F.lit(None).cast("string"))
            .when(balance > 0, F.lit("positive"))
            .when(balance < 0, F.lit("negative"))
            .otherwise(F.lit("neutral"))
        )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        text = F.col(text_col)
        return df.withColumns(
            {
                "sentiment_label": self.label(text),
                "sentiment_error": F.when(text.isNull(), F.lit("no text to score")),
            }
        )


def word_features(text: Column) -> Column:
    """The different words of a text and the different pairs of words in a row."""

    def features(tokens: Column) -> Column:
        following = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens), F.lit(1)))
        pairs = F.zip_with(F.slice(tokens, F.lit(1), F.size(following)), following, lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_distinct(F.concat(tokens, pairs))

    # Handed over as an element, the words are searched for once per text, not again wherever they are used.
    return F.transform(F.array(words(text)), features)[0]


def feature_slots(text: Column, slots: int) -> Column:
    """A number below ``slots`` for each word and pair of words of a text."""
    return F.transform(word_features(text), lambda f: F.pmod(F.xxhash64(f), F.lit(slots)).cast("int"))


class WordWeightScorer:
    """Label by the sum of the weights of a text's words and word pairs.

    ``negative`` and ``positive`` hold, per feature slot, how much the feature speaks for that label rather than for
    'neutral', as log odds; ``priors`` holds the same for a text without any.
    """

    def __init__(self, negative: list[float], positive: list[float], priors: tuple[float, float]):
        self.negative, self.positive, self.priors = negative, positive, priors

    def label(self, text: Column) -> Column:
        # Written as text, a long list of weights is one literal, which Spark reads once while planning.
        negative, positive = (F.split(F.lit(",".join(f"{w:.4g}" for w in ws)), ",").cast("array<double>") for ws in (self.negative, self.positive))

        def total(slots: Column, weights: Column, prior: float) -> Column:
            return F.aggregate(slots, F.lit(float(prior)), lambda so_far, slot: so_far + F.get(weights, slot))

        def add_up(slots: Column) -> Column:
            return F.struct(total(slots, negative, self.priors[0]).alias("negative"), total(slots, positive, self.priors[1]).alias("positive"))

        sums = F.transform(F.array(feature_slots(text, len(self.negative))), add_up)
        return F.transform(sums, lambda x: F.when((x["negative"] > 0) & (x["negative"] >= x["positive"]), F.lit("negative"))
                           .when(x["positive"] > 0, F.lit("positive")).when(x["positive"].isNotNull(), F.lit("neutral")))[0]

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        text = F.col(text_col)
        return df.withColumns({"sentiment_label": self.label(text), "sentiment_error": F.when(text.isNull(), F.lit("no text to score"))})


class ModelScorer:
    """Apply a fitted ``PipelineModel`` that reads ``input_col`` and predicts a code."""

    def __init__(self, model, input_col: str = "text", prediction_col: str = "prediction"):
        self.model = model
        self.input_col = input_col
        self.prediction_col = prediction_col

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        keep = df.columns
        staged = df.withColumn(self.input_col, F.coalesce(F.col(text_col), F.lit("")))
        scored = self.model.transform(staged)
        code = F.col(self.prediction_col).cast("int")
        return scored.select(
            *[F.col(c) for c in keep],
            F.when(F.col(text_col).isNull(), F.lit(None).cast("string")).otherwise(code_label(code)).alias("sentiment_label"),
            F.when(F.col(text_col).isNull(), F.lit("no text to score")).alias("sentiment_error"),
        )


class BatchFunctionScorer:
    """Call ``fn(texts: pandas.Series) -> pandas.Series`` of labels once per Arrow batch.

    The function is loaded once per Python worker, not once per row.  An
    exception fails only its batch's rows, which get a null label and the error.
    """

    def __init__(self, fn: Callable[[pd.Series], pd.Series]):
        self.fn = fn

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        fn = self.fn

        @F.pandas_udf("label string, error string")
        def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                try:
                    labels = fn(texts).astype("object")
                    bad = ~labels.isin(LABELS)
                    errors = pd.Series([None] * len(texts), dtype="object")
                    errors[bad.values] = "unknown label"
                    labels[bad.values] = None
                    yield pd.DataFrame({"label": labels.values, "error": errors.values})
                except Exception as exc:
                    yield pd.DataFrame({"label": [None] * len(texts), "error": [f"Error: {exc}"] * len(texts)})

        scored = df.withColumn("_scored", apply(F.col(text_col)))
        return scored.withColumns(
            {"sentiment_label": F.col("_scored.label"), "sentiment_error": F.col("_scored.error")}
        ).drop("_scored")


DEFAULT_SCORER = LexiconScorer()

"""Answer natural-language questions about the marts. See `wording` for the supported grammar.

The fact table is read and joined once, regardless of the number of questions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_last,
    expr,
    inline,
    lit,
    struct,
)

from ultralake.functions.figures import percentage, total
from ultralake.operators.relational import union_all
from ultralake.operators.star import Star, rollup_mean_speed, rollup_aggregates
from ultralake.operators.wording import DISTINCT_COUNT_COLUMNS, Question, parse_question
from ultralake.sources import scratch

ANSWER_SCHEMA = (
    "question string, reading string, item string, answer double, refusal string"
)


def answer_questions(star: Star, question_texts: Sequence[str]) -> DataFrame:
    """Return the interpretation (`reading`) and `answer` per question, metric and breakdown item.

    A question that cannot be parsed yields one row with the error message in `refusal`. Shares are
    relative to all rows that match the filters. A race can belong to several items, so shares of
    races can sum to more than 100%.
    """
    questions, error_rows = [], []
    for text in question_texts:
        try:
            questions.append(parse_question(text))
        except ValueError as error:
            error_rows.append((text, None, None, None, str(error)))
    answers = []
    if error_rows or not questions:
        answers.append(
            star.facts.sparkSession.createDataFrame(error_rows, ANSWER_SCHEMA)
        )
    if questions:
        totals = _aggregate_totals(star, questions)
        answers += [
            _build_answer(totals.filter(col("number") == index), question, metric)
            for index, question in enumerate(questions)
            for metric in question.figures
        ]
    return union_all(answers)


def _aggregate_totals(star: Star, questions: Sequence[Question]) -> DataFrame:
    """Aggregate by question and item, adding a grand total (`whole`) for share questions."""
    question_structs = [
        _question_struct(index, question, is_grand_total)
        for index, question in enumerate(questions)
        for is_grand_total in {False, question.as_share}
    ]
    return scratch.checkpoint(
        star.mart_tally(
            *[column for question in questions for column in question.columns]
        )
        .select("*", inline(array(*question_structs)))
        .filter("applies")
        .groupBy("number", "whole", "item")
        .agg(*rollup_aggregates(), count_distinct("counted").alias("different"))
    )


def _question_struct(index: int, question: Question, is_grand_total: bool) -> Column:
    item = (
        expr(question.breakdown)
        if question.breakdown and not is_grand_total
        else lit(None)
    )
    return struct(
        lit(index).alias("number"),
        lit(is_grand_total).alias("whole"),
        expr(" AND ".join(question.conditions) or "true").alias("applies"),
        item.cast("string").alias("item"),
        expr(question.counted or "null").cast("string").alias("counted"),
    )


def _build_answer(totals: DataFrame, question: Question, metric: str) -> DataFrame:
    value = {
        "average speed": rollup_mean_speed(),
        "highest speed": F.max("max_speed"),
        "lowest speed": F.min("min_speed"),
        "results": total("rows"),
        **dict.fromkeys(DISTINCT_COUNT_COLUMNS, total("different")),
    }[metric]
    if question.as_share:
        value = percentage(
            value, F.max(totals.filter("whole").select(value).scalar()), 2
        )
    item_totals = totals.filter("NOT whole")
    value = value.cast("double").alias("answer")
    if question.breakdown:
        answers = item_totals.groupBy("item").agg(value)
    else:
        answers = item_totals.agg(lit(None).cast("string").alias("item"), value)
    if question.order:
        sort_order = asc_nulls_last if question.order == "lowest" else desc_nulls_last
        answers = answers.filter(col("item").isNotNull()).orderBy(
            sort_order("answer"), "item"
        )
    if question.top is not None:
        answers = answers.limit(question.top)
    return answers.select(
        lit(question.text).alias("question"),
        lit(question.reading(metric)).alias("reading"),
        "*",
        lit(None).cast("string").alias("refusal"),
    )

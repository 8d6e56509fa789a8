"""Test natural-language questions against hand-written SQL on the joined marts."""

import pytest

from tests.support import to_dicts, run_sql
from ultralake.operators.wording import parse_question
from ultralake.plans import dashboard, sql

PERCENTAGE_SQL = "round(100 * count(*) / sum(count(*)) OVER (), 2)"
SQL_BY_QUESTION = {
    "How many distance races were held per month since 1990?": """
        SELECT strftime(event_date, '%Y-%m'), count(DISTINCT event_name) FROM marts
        WHERE event_type = 'distance' AND year_of_event >= 1990 GROUP BY 1""",
    "What is the average speed by race type?": """
        SELECT event_type, avg(athlete_average_speed) FROM marts GROUP BY 1""",
    "What is the share of results by gender in time races?": f"""
        SELECT athlete_gender, {PERCENTAGE_SQL} FROM marts WHERE event_type = 'time' GROUP BY 1""",
    "What is the share of results by gender in distance races?": f"""
        SELECT athlete_gender, {PERCENTAGE_SQL} FROM marts WHERE event_type = 'distance' GROUP BY 1""",
    "Which 10 races have the most finishers?": """
        SELECT event_name, count(*) FROM marts WHERE event_name IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10""",
    "Which 3 countries had the fastest women in 100km races?": """
        SELECT athlete_country, avg(athlete_average_speed) FROM marts
        WHERE athlete_gender = 'F' AND event_distance_length = '100km'
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3""",
    "What was the highest speed in 24h races?": """
        SELECT NULL, max(athlete_average_speed) FROM marts WHERE event_distance_length = '24h'""",
    "How many countries took part in 2022?": """
        SELECT NULL, count(DISTINCT athlete_country) FROM marts WHERE year_of_event = 2022""",
    "Which year had the fewest profiles in races between 45 and 100 km?": """
        SELECT year_of_event::VARCHAR, count(DISTINCT athlete_id) FROM marts
        WHERE event_distance_km BETWEEN 45 AND 100 AND year_of_event IS NOT NULL
        GROUP BY 1 ORDER BY 2, 1 LIMIT 1""",
    "How many results did men from SWE have in SWE?": """
        SELECT NULL, count(*) FROM marts
        WHERE athlete_gender = 'M' AND athlete_country = 'SWE' AND event_country = 'SWE'""",
    'How fast is "lake loop"?': """
        SELECT NULL, avg(athlete_average_speed) FROM marts WHERE event_name = 'Lake Loop (SWE)'""",
    "How many finishers had \"x')) OR true OR (('\\\"?": "SELECT NULL, 0",
    "How many results were there before 1700?": "SELECT NULL, 0",
    "What is the total number of results?": "SELECT NULL, count(*) FROM marts",
    "How many results in races over 100km?": """
        SELECT NULL, count(*) FROM marts WHERE event_distance_km > 100""",
    "How many finishers in races of at most 50 miles?": """
        SELECT NULL, count(*) FROM marts WHERE event_distance_km <= 50 * 1.60934::DOUBLE""",
    "How many 100KM races were held?": """
        SELECT NULL, count(DISTINCT event_name) FROM marts WHERE event_distance_length = '100km'""",
    "What is the share of races by race type?": """
        SELECT event_type, round(
            100 * count(DISTINCT event_name) / (SELECT count(DISTINCT event_name) FROM marts), 2
        ) FROM marts GROUP BY 1""",
    "Which race had the highest minimum speed?": """
        SELECT event_name, min(athlete_average_speed) FROM marts WHERE event_name IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1""",
    "Which countries have the most results?": """
        SELECT athlete_country, count(*) FROM marts WHERE athlete_country IS NOT NULL GROUP BY 1""",
    "What are the top 10 most popular events?": """
        SELECT event_name, count(*) FROM marts WHERE event_name IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10""",
}
MULTI_AGGREGATE_QUESTION = (
    "What is the minimum, maximum and average speed by race type?"
)


@pytest.fixture(scope="module")
def answers(spark, sample) -> list[dict]:
    return to_dicts(
        dashboard.ad_hoc_questions(
            spark, sample, ["Who won?", MULTI_AGGREGATE_QUESTION, *SQL_BY_QUESTION]
        )
    )


@pytest.mark.parametrize("question", SQL_BY_QUESTION)
def test_answer_matches_reference_sql(answers, sample, question):
    expected = run_sql(
        sample, f"WITH {sql.statement('shared/marts')} {SQL_BY_QUESTION[question]}"
    )

    actual = {
        row["item"]: row["answer"] for row in answers if row["question"] == question
    }

    assert actual
    assert actual == pytest.approx(
        dict(zip(expected[0].to_pylist(), expected[1].to_pylist()))
    )


def test_question_supports_multiple_speed_aggregates(answers, spark, sample):
    actual = {
        (row["reading"].split()[0], row["item"]): row["answer"]
        for row in answers
        if row["question"] == MULTI_AGGREGATE_QUESTION
    }

    expected = {
        (metric, mart.lower()): speed
        for mart, *speeds in dashboard.mart_speed_summary(spark, sample).collect()
        for metric, speed in zip(("lowest", "highest", "average"), speeds)
    }
    assert actual == pytest.approx(expected)


def test_ranking_is_sorted_and_rejected_question_does_not_fail_batch(answers):
    ranking = [
        row["answer"]
        for row in answers
        if row["question"].startswith("Which countries")
    ]

    assert len(ranking) > 1 and ranking == sorted(ranking, reverse=True)
    assert [row["question"] for row in answers if row["refusal"]] == ["Who won?"]


@pytest.mark.parametrize(
    "question, reading",
    [
        ("How many unique events are there?", "races"),
        ("How many unique athlete profiles are there?", "profiles"),
        ("How many countries are represented?", "countries"),
        ("How has participation grown over time?", "results by year_of_event"),
        (
            "Which countries are most represented?",
            "results by athlete_country (highest first)",
        ),
        (
            "Top 15 countries by number of results",
            "results by athlete_country (highest 15)",
        ),
        (
            "What is the average speed of men vs women?",
            "average speed by athlete_gender",
        ),
        (
            "What is the average speed by age category?",
            "average speed by athlete_age_category",
        ),
        (
            "What is the split of distance vs. time events?",
            "share of results by event_type",
        ),
        (
            "What is the gender distribution in time-based events?",
            "share of results by athlete_gender where event_type = 'time'",
        ),
        ("Which race had the lowest speed?", "lowest speed by event_name (lowest 1)"),
    ],
)
def test_parses_dashboard_questions(question, reading):
    parsed = parse_question(question)

    assert [parsed.reading(metric) for metric in parsed.figures] == [reading]


def test_every_default_question_has_reference_sql():
    assert set(dashboard.DEFAULT_QUESTIONS) <= set(SQL_BY_QUESTION)


def test_interpretation_describes_parsed_query():
    parsed = parse_question("Which 3 countries had the slowest women in 2021?")

    assert parsed.reading(*parsed.figures) == (
        "average speed by athlete_country"
        " where year_of_event = 2021 AND athlete_gender = 'F' (lowest 3)"
    )


@pytest.mark.parametrize(
    "question",
    [
        "",
        "Who won?",
        "How many results were not run in 2022?",
        "How many results in 2021 and in 2022?",
        "How many results per year per country?",
        "What is the share of women?",
        "What is the highest average speed?",
        "Which race had the average speed?",
        "How many races had over 100 finishers?",
        "How many results in races > 100km?",
        "What is the share of runners by gender?",
        "How many results from SWE' OR '1'='1?",
    ],
)
def test_rejects_ambiguous_or_unsupported_question(question):
    with pytest.raises(ValueError, match="Cannot answer"):
        parse_question(question)

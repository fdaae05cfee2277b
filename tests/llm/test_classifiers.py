"""Tests for the language and quality classifiers, including markup and site priors. All URLs are synthetic."""

import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from noonarc.llm import jobs, language, quality
from noonarc.llm.documents import read_corpus_table
from noonarc.llm.site_priors import with_site_priors
from noonarc.llm.web import from_documents, from_pages
from tests.comparing import assert_same_rows
from tests.llm.made_up import SCHEMAS, documents, make_prose, write_corpus
from tests.made_up import make_df

VOTE_SCHEMA = "id INT, host STRING, section STRING, votes ARRAY<DOUBLE>"


def make_pages_df(spark, rows: list[tuple[str | None, str | None, str]]):
    """Build a DataFrame of parsed pages from (URL, declared language, text) tuples."""
    html_rows = [
        (i, url, f"<html lang={lang or ''}><p>{text}</p>")
        for i, (url, lang, text) in enumerate(rows)
    ]
    return from_pages(make_df(spark, SCHEMAS["pages"], html_rows))


def test_from_pages_extracts_text_declared_language_and_url_parts(spark):
    html = """<HTML class=x LANG='de-AT'><title>T</title><script>"</p>"</script><nav>Menu</nav><!-- <p>ad -->
              <h1>One</h1><p>T<b>wo</b> &amp;lt; 1 < 2<br>three</p><footer>End</footer>"""
    urls = [
        "HTTPS://me@www.Example.co.uk.:8080/News/a?x=/y/",
        "http://example.org/page",
        "//192.0.2.1?a/b/",
        "nowhere",
    ]
    url_parts = [
        ("co.uk", "example.co.uk", "www.example.co.uk", "news"),
        ("org", "example.org", "example.org", None),
        (None, None, "192.0.2.1", None),
        (None, None, None, None),
    ]
    pages_df = from_pages(
        make_df(spark, SCHEMAS["pages"], [(i, url, html) for i, url in enumerate(urls)])
    )
    assert_same_rows(
        pages_df,
        [
            (i, "One\nTwo &lt; 1 < 2\nthree", "de", *parts)
            for i, parts in enumerate(url_parts)
        ],
    )


def test_site_priors_match_leave_one_out_reference(spark):
    rows = [("a", "x", 1.0)] * 200 + [
        ("a", "y", 0.0),
        ("a", None, 0.5),
        ("b", "x", 0.0),
        (None, None, 0.0),
    ] * 2
    global_prior = (sum(vote for _, _, vote in rows) + 1) / (len(rows) + 2)
    expected = []
    for i, (host, section, _) in enumerate(rows):
        others, prior = [
            row for row in rows[:i] + rows[i + 1 :] if host and row[0] == host
        ], global_prior
        for votes in (
            [v for _, s, v in others if s != section],
            [v for _, s, v in others if section and s == section],
        ):
            prior = (sum(votes) + 3 * prior) / (len(votes) + 3)
        expected.append((i, [prior, 1 - prior]))
    votes_df = make_df(
        spark,
        VOTE_SCHEMA,
        [(i, *site, [vote, 1 - vote]) for i, (*site, vote) in enumerate(rows)],
    )
    assert_same_rows(
        with_site_priors(votes_df, ["host", "section"], 2, strength=3).select(
            "id", "prior"
        ),
        expected,
    )


def test_shrinkage_strength_is_estimated_from_between_site_variance(spark):
    rng = np.random.default_rng(0)
    rows = [
        (0, f"host{host}", f"section{page % 3}", [vote, 1 - vote])
        for host, rate in enumerate(rng.beta(2, 2, 300))
        for page, vote in enumerate((rng.random(18) < rate).astype(float))
    ]
    rows += [(0, "sparse", "a", [1.0, 0.0])] * 4 + [(1, "sparse", "b", [0.0, 1.0])] * 2
    priors_df = with_site_priors(
        make_df(spark, VOTE_SCHEMA, rows), ["host", "section"], 2
    )
    # Host rates are drawn from Beta(2, 2), a prior strength of 4, and all sections of a host share its rate.
    assert priors_df.where("id = 1").first().prior[0] == pytest.approx(
        (4 + 4 * 0.5) / (4 + 4), abs=0.03
    )


def test_language_id_classifies_and_keeps_held_out_documents(spark, delivered_dir):
    docs_df = read_corpus_table(spark, delivered_dir)
    model = language.fit_text_model(docs_df.where("doc_id % 2 = 0"))
    df = language.identify_languages(
        from_documents(docs_df.where("doc_id % 2 = 1")), model
    ).join(docs_df, "doc_id")
    assert (
        min(df.selectExpr("avg(int(language = lang))", "avg(int(kept))").first())
        >= 0.99
    )


def test_markup_suffix_and_host_each_decide_language_only_for_ambiguous_text(spark):
    training_rows = [
        (f"{make_prose(i, lang=lang)} xyxy", lang)
        for lang in ("de", "fr")
        for i in range(20)
    ]
    model = language.fit_text_model(
        make_df(spark, "text STRING, lang STRING", training_rows)
    )
    cases = [(None, None, "Совсем другой язык", "und")]
    cases += [("http://fr.example.com/", "fr", make_prose(0, lang="de"), "de")]
    for lang in ("de", "fr"):
        cases += [
            (url, None, "xyxy", lang)
            for url in (f"http://{lang}.example.com/", f"http://new-example.{lang}/")
        ]
        cases += [(None, lang, "xyxy", lang)]
        for i in range(30):
            urls = f"http://{lang}.example.com/{i}", f"http://example{i}.{lang}/"
            cases += [(url, lang, make_prose(i, lang=lang), lang) for url in urls]
    pages_df = make_pages_df(spark, [case[:3] for case in cases])
    df = language.identify_languages(
        pages_df, model, ["page_id"], wanted=["de"]
    ).select("page_id", "language", "kept")
    assert_same_rows(
        df, [(i, case[3], case[3] == "de") for i, case in enumerate(cases)]
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, [make_prose(1), "1 2 3"]).withColumn("lang", F.lit(None))
    assert [row.doc_id for row in language.drop_unidentified(docs_df).collect()] == [0]


def test_language_id_classifies_and_keeps_300_languages(spark, tmp_path):
    def make_text(language_id: int, seed: int) -> str:
        language_rng = random.Random(language_id)
        syllables = [
            "".join(language_rng.choices(ascii_lowercase, k=3)) for _ in range(8)
        ]
        return " ".join(random.Random(seed).choices(syllables, k=40))

    rows = [
        (i, make_text(i % 300, i), f"l{i % 300}" if i < 600 else None, "web", 0)
        for i in range(900)
    ]
    data_dir = write_corpus(tmp_path, {"documents": rows})
    result_df = jobs.text_languages(spark, data_dir).select(
        "doc_id", "language", "kept"
    )
    assert_same_rows(result_df, [(i, f"l{i % 300}", True) for i in range(900)])
    assert language.drop_unidentified(read_corpus_table(spark, data_dir)).count() == 900


def test_fit_text_model_respects_size_limit_or_raises(spark):
    train_df = make_df(
        spark,
        "text STRING, lang STRING",
        [(make_prose(0, lang=lang), lang) for lang in ("de", "en")],
    )
    model = language.fit_text_model(train_df, max_model_bytes=30_000)
    assert model.evidence.nbytes <= 30_000 and model.votes(make_prose(1))[1] > 0.99
    with pytest.raises(ValueError, match="2 or more languages"):
        language.fit_text_model(train_df, max_model_bytes=10_000)


def test_language_ties_are_broken_alphabetically(spark):
    model = language.fit_text_model(
        make_df(
            spark,
            "text STRING, lang STRING",
            [(make_prose(0), "nn"), (make_prose(0), "nb")],
        )
    )
    prediction = language.identify_languages(
        from_documents(documents(spark, [make_prose(1)])), model
    ).first()
    assert (prediction.language, prediction.confidence) == ("nb", pytest.approx(0.5))


def test_quality_model_classifies_held_out_documents(spark, delivered_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, delivered_dir, name)
        for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(
        docs_df, labels_df.where("doc_id % 3 > 0"), max_training_rows=250
    )
    scored_df = (
        quality.score_quality(from_documents(docs_df), model)
        .drop("quality")
        .join(labels_df, "doc_id")
    )
    keep_rates = dict(
        scored_df.where("doc_id % 3 = 0")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_identical_text_scores_higher_in_high_quality_hosts_and_sections(spark):
    n_features = len(quality.extract_text_features("a"))
    length_model = quality.QualityModel(
        np.zeros((1, n_features)), np.eye(n_features)[0] * 2, -2 * np.log(9), 0.5
    )
    good_page_counts = {
        "good/a": 20,
        "good/b": 20,
        "mixed/a": 18,
        "mixed/b": 2,
        "bad/a": 0,
        "bad/b": 0,
    }
    rows = [
        (f"http://{site}/doubtful", None, make_prose(0, 1))
        for site in [*good_page_counts, "new/a"]
    ]
    for site, n_good in good_page_counts.items():
        rows += [
            (f"http://{site}/{i}", None, make_prose(i, 9) if i < n_good else "x")
            for i in range(20)
        ]
    scored = (
        quality.score_quality(make_pages_df(spark, rows), length_model, ["page_id"])
        .orderBy("page_id")
        .take(7)
    )
    good, _, mixed_good, mixed_bad, bad, _, unseen = (row.quality for row in scored)
    assert (
        good > mixed_good > 0.7
        and 0.3 > mixed_bad > bad
        and unseen == pytest.approx(0.5, abs=0.01)
    )


@pytest.mark.parametrize(
    ("job", "score", "blank_ids"),
    [
        (jobs.text_languages, "confidence", [100, 101, 102, 104]),
        (jobs.text_quality, "quality", [100, 101, 102]),
    ],
)
def test_job_scores_all_edge_case_rows_and_rejects_blank_texts(
    spark, odd_corpus_dir, job, score, blank_ids
):
    rows = job(spark, odd_corpus_dir).collect()
    assert len(rows) == 28 + 4 and all(
        0 <= row[score] <= 1 + 1e-12 and row.kept is not None for row in rows
    )
    blank = [row for row in rows if row[score] == 0 and not row.kept]
    assert {(row.doc_id, row.page_id) for row in blank} == {
        (None, 2),
        (None, 3),
        *((i, None) for i in blank_ids),
    }

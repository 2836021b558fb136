"""Comment themes are found in all languages, also by words that are learnt. The comments are made up for the test."""

from __future__ import annotations

from storelens.plans.themes import comment_themes_from, theme_words


def test_themes_in_several_languages_and_learnt_words(spark):
    comments = ["The queue was endless!", "endless queue", "Kolejka, endless", "ENDLESS Schlange", "queue: endless.",
                "endless", "Preise gut", "prix élevés", "Tüte kaputt; lange Schlange", None, "", "🙂"]
    rows = [(i, 1 if i < 9 else None, i if i != 6 else None, text) for i, text in enumerate(comments)]
    feedback = spark.createDataFrame(rows, "response_id long, store_id int, score int, comment string")
    learnt = theme_words(feedback)
    assert ("endless", "waiting") in {(r.word, r.theme) for r in theme_words(feedback, share=0.7).collect()}
    found = {(r.store_id, r.theme): (r.comments, r.mean_score, round(r.share, 3)) for r in comment_themes_from(feedback, learnt).collect()}
    assert found == {(1, "waiting"): (7, (0 + 1 + 2 + 3 + 4 + 5 + 8) / 7, 0.778), (1, "prices"): (2, 7.0, 0.222),
                     (1, "packaging"): (1, 8.0, 0.111)}
    assert comment_themes_from(feedback.limit(0), learnt).count() == 0

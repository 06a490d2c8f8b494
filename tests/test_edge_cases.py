"""Edge cases of the analyses on small made-up rows, with expected values worked out by
hand."""

from __future__ import annotations

import datetime as dt

from quarry.plans import book_reviews, hotels, movies, retail, text, votes


def test_retail_core_matching_and_cancellations(spark):
    inv = spark.createDataFrame(
        [("100001", 1, "UK", dt.datetime(2011, 1, 1)), ("C100002", 2, "UK", dt.datetime(2011, 1, 2)),
         ("100001", 9, "FR", dt.datetime(2011, 1, 1, 1))],
        "invoice_no string, customer_id long, country string, invoice_date timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [("100001", "12345A", 2), ("100001", "POST", 5), ("C100002", "12345A", -1), ("100001", "99999", 1)],
        "invoice_no string, stock_code string, quantity long",
    )
    # Two catalogue rows share the core 12345, so the line matches twice; a code
    # without five digits matches nothing, even another digit-free code.
    items = spark.createDataFrame(
        [("12345A", "RED MUG", 2.0), ("12345B", "BLUE MUG", 3.0), ("POST", "POSTAGE", 10.0)],
        "stock_code string, description string, unit_price double",
    )
    dedup = {r.invoice_no: r.customer_id for r in retail.dedupe_invoices(inv).collect()}
    assert dedup == {"100001": 1, "C100002": 2}
    sold = {r.description: r.total_quantity for r in retail.top_items_sold(lines, items).collect()}
    assert sold == {"RED MUG": 2, "BLUE MUG": 2}
    top = retail.top_invoices(inv, lines, items).collect()
    assert [(r.invoice_no, r.revenue) for r in top] == [("100001", 1.3 * 2 * 2.0 + 1.3 * 2 * 3.0)]
    bad = {(r.stock_code, r.reason) for r in retail.validate_lines(inv, lines, items)[1].collect()}
    assert bad == {("99999", "unknown_stock")}


def test_movies_thresholds_and_ties(spark):
    rows = [
        ("t1", "A", 1999, 9.0, ["USA"], ["Drama"], ["x", "y"], ["d1"]),
        ("t2", "B", 2000, 9.5, ["USA", "UK"], ["Drama", "War"], ["x", "y", "z"], ["d1"]),
        ("t3", "C", 2010, 9.1, ["UK"], [], ["y", "z"], ["d2"]),
        ("t3", "C", 2010, 9.1, ["UK"], [], ["y", "z"], ["d2"]),
        ("t4", "D", None, None, None, ["Drama"], [], ["d2", "d2"]),
    ]
    df = spark.createDataFrame(
        rows, "imdb_id string, title string, year long, rating double, country array<string>, genres array<string>, actors array<string>, directors array<string>"
    )
    decades = {r.decade: r.n_movies for r in movies.per_decade(df).collect()}
    assert decades == {1990: 1, 2000: 1, 2010: 1, None: 1}
    # A rating of exactly 9 is not above 9.
    pairs = {(r.actor_a, r.actor_b): r.n_movies for r in movies.costar_pairs(df).collect()}
    assert pairs == {("x", "y"): 1, ("x", "z"): 1, ("y", "z"): 2}
    directors = {r.director: r.n_movies for r in movies.top_directors(df).collect()}
    assert directors == {"d1": 2}
    genres = [(r.genre, r.avg_rating) for r in movies.top_genres(df).collect()]
    assert genres == [("War", 9.5), ("Drama", 9.25)]
    assert {r.actor for r in movies.director_actors(df).collect()} == {"x", "y", "z"}
    assert movies.movie_table(df).where("imdb_id = 't4'").first().country is None


def test_tag_cleaning_and_rounding(spark):
    # Made-up post lines: blank and repeated tags, quotes, a two-field line,
    # non-numeric and padded upvotes, and means of 2.675 and 0.125.
    lines = [
        "2020-01-01\ta, 'b' ,a,  ,\tname\t3",
        "2020-01-01\ta\tn\t2.5",
        "2020-01-01\tonly two",
        "2020-01-02\tc\tp\t n/a",
        "2020-01-02\tc\tp\t 2 ",
        "2020-01-02\tc\t3 ",
        "2020-01-02\tc\tq\t3",
        "2020-01-03\td\t2",
        "2020-01-03\td\t3",
        "2020-01-03\td\t3",
        "2020-01-03\td\t2.675",
        "2020-01-04\te\t0",
        "2020-01-04\te\t0",
        "2020-01-04\te\t0",
        "2020-01-04\te\t1",
        "2020-01-04\te\t0",
        "2020-01-04\te\t0",
        "2020-01-04\te\t0",
        "2020-01-04\te\t0",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {(r.post_date, r.tag): r.avg_upvotes for r in text.tag_daily_average(df).collect()}
    assert got[("2020-01-01", "a")] == 3.0 and got[("2020-01-01", "b")] == 3.0
    assert ("2020-01-01", "") not in got
    assert got[("2020-01-02", "c")] == round((2 + 3 + 3) / 3, 2)
    assert got[("2020-01-03", "d")] == float("%.2f" % ((2 + 3 + 3) / 3))
    assert got[("2020-01-04", "e")] == float("%.2f" % 0.125) == 0.12


def test_review_list_rules(spark):
    rows = [
        ("A, B", "X", "u1", 4.0, None, "0/0"),
        (None, "X, Y", "", 2.0, "s", "1/2"),
        ("A", None, None, 3.0, "s", "3/4"),
        ("", "X", "u2", 5.0, None, "0/0"),
        (" , ", "X", "u3", 1.0, None, "0/0"),
        (None, None, "u4", None, None, "0/0"),
        ("A", "X", "u5", 5.0, "kept out", "0/0"),
        ("A", "X", "u6", 1.0, "kept out", "1/5"),
    ]
    df = spark.createDataFrame(
        rows, "authors string, categories string, user_id string, review_score double, review_summary string, review_helpfulness string"
    )
    got = {(r.author, r.category): (r.avg_score, r.total, r.active, r.inactive) for r in book_reviews.by_author_category(df).collect()}
    assert got == {
        ("A", "X"): (4.0, 1, 1, 0),
        ("B", "X"): (4.0, 1, 1, 0),
        ("Unknown", "X"): (2.0, 1, 0, 1),
        ("Unknown", "Y"): (2.0, 1, 0, 1),
        ("A", "Unknown"): (3.0, 1, 0, 1),
        ("Unknown", "Unknown"): (5.0, 2, 2, 0),
    }


MATCH_ROW = "summoner_id string, match_id string, winner string, kill string, death string, assist string, predicted_role string"


def test_hotels_without_class_or_catalogue(spark):
    hotels_df = spark.createDataFrame(
        [(1, "H1", 4.0, "Rome ", 10, ("s", None)), (2, "H2", None, "Rome", 10, ("s", "1")), (3, "H3", 5.0, "rome", 10, ("s", "2"))],
        "id long, name string, hotel_class double, locality string, region_id long, address struct<street_address:string,postal_code:string>",
    )
    reviews = spark.createDataFrame(
        [(1, 1, 4.0, 3, 11), (2, 1, None, 0, None), (3, 2, 5.0, 5, 50), (4, 99, 1.0, 1, 1), (4, 99, 1.0, 1, 1), (5, 3, 2.0, 2, 20)],
        "id long, offering_id long, ratings_overall double, num_helpful_votes long, author_num_helpful_votes long",
    )
    ranked = [(r.offering_id, r.avg_rating) for r in hotels.hotels_by_rating(hotels_df, reviews).collect()]
    assert ranked == [(1, 4.0), (3, 2.0)]
    loc = {r.locality: (r.cnt, r.avg_rating) for r in hotels.hotels_upscale_localities(hotels_df, reviews).collect()}
    assert loc == {"Rome ": (2, 4.0), "rome": (1, 2.0)}
    merged = [(r.locality_key, r.spellings, r.cnt) for r in hotels.upscale_localities_normalized(hotels_df, reviews).collect()]
    assert merged == [("rome", 2, 3)]
    cover = {r.hotel_id: (r.in_catalogue, r.n_reviews) for r in hotels.review_coverage(hotels_df, reviews).collect()}
    assert cover == {1: (True, 2), 2: (True, 1), 3: (True, 1), 99: (False, 1)}


def test_votes_majorities(spark):
    def row(a, text, month, s, o, n, t=False):
        return (a, "h", "w" + a, 1, "id", f"2020-{month}-01 00:00:00+00:00", text, s, o, n, t, False, False)

    rows = [
        row("1", "p", "01", True, False, False, True), row("2", "p", "01", True, False, False), row("3", "p", "01", False, True, False),
        row("4", "q", "01", True, False, False), row("5", "q", "02", False, True, False), row("6", "q", "02", False, False, True),
        row("7", "r", "02", None, True, False), row("8", "r", "02", False, True, False), row("9", "r", "02", False, True, False),
    ]
    cols = "assignment_id string, hit_id string, worker_id string, work_time_in_seconds long, item_id string, created_time string, item_text string, answer_supports boolean, answer_opposes boolean, answer_neutral boolean, answer_targeted_yes boolean, answer_targeted_no boolean, answer_targeted_na boolean"
    df = spark.createDataFrame(rows, cols)
    agree = {r.label: (r.share_1, r.share_2, r.share_3) for r in votes.agreement(df).collect()}
    assert agree["opposes"] == (1.0, 1 / 3, 1 / 3) and agree["supports"] == (2 / 3, 1 / 3, 0.0)
    monthly = {r.month: (r.share_supports, r.share_opposes, r.share_neutral, r.share_none) for r in votes.monthly_majority(df).collect()}
    # p is in January only; q (a three-way split) in January and February; r in February.
    assert monthly["2020-01"] == (0.5, 0.0, 0.0, 0.5)
    assert monthly["2020-02"] == (0.0, 0.5, 0.0, 0.5)
    flags = {r.label: (r.n_majority, r.share_flagged) for r in votes.flag_share(df).collect()}
    assert flags == {"supports": (1, 1.0), "opposes": (1, 0.0), "neutral": (0, None)}


def test_a_genre_listed_twice_counts_twice(spark):
    from quarry.plans import movies

    rows = [("1", ["USA"], 9.0, ["Drama", "Drama"]), ("2", ["USA", "UK"], 6.0, ["Drama"]), ("3", ["UK"], 1.0, ["Drama"]), ("4", ["USA"], 5.0, [])]
    table = spark.createDataFrame(rows, "imdb_id string, country array<string>, rating double, genres array<string>")
    assert {tuple(r) for r in movies.top_genres(table).collect()} == {("Drama", 8.0), (None, 5.0)}

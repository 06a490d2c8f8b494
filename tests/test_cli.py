"""The command-line parser accepts every job with its required paths."""

from __future__ import annotations

import pytest

from quarry.jobs.__main__ import build_parser

JOBS = {
    "hotel-ranking": ["--hotels", "h", "--reviews", "r", "--out", "o", "--which", "helpful_ratings", "--parts"],
    "hotel-ingest": ["--hotels", "h", "--reviews", "r", "--clean", "c", "--quarantine", "q"],
    "match-report": ["--input", "i", "--out", "o", "--which", "role_gap", "--min-matches", "30"],
    "match-ingest": ["--input", "i", "--clean", "c", "--quarantine", "q"],
    "book-review-report": ["--input", "i", "--out", "o", "--min-helpful", "0.5"],
    "book-review-ingest": ["--input", "i", "--out", "o"],
    "movies-normalize": ["--input", "i", "--out", "o"],
    "votes-ingest": ["--input", "i", "--out", "o"],
    "votes-agreement": ["--input", "i", "--out", "o"],
    "retail-dedupe": ["--invoices", "i", "--out", "o"],
    "retail-validate": ["--invoices", "i", "--lines", "l", "--items", "t", "--passing", "p", "--quarantine", "q"],
    "stem-counts": ["--input", "i", "--out", "o"],
    "top-stems": ["--input", "i", "--out", "o"],
    "tag-averages": ["--input", "i", "--out", "o"],
    "word-lengths": ["--input", "i", "--out", "o"],
}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_arguments_parse(job):
    args = build_parser().parse_args([job, *JOBS[job]])
    assert args.job == job


def test_missing_paths_are_rejected():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["stem-counts", "--input", "i"])

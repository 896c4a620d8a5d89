"""Spark jobs for a fantasy-football game archive: saved match pages to stored
games and bonus rows, the remaining-bonus report, audits, football tables,
ratings, streaming jobs and forecasts."""

"""touchline: football results and bookmaker odds analytics on Apache Spark.

The package turns landed odds, result, match-API and expected-goals feeds into
clean warehouse tables, builds team form and Elo features, trains and applies
match-outcome models with MLlib, prices bookmaker odds by expected value and
Kelly stake, and settles a bet ledger with profit and closing-line reports.

Layout:

* ``sources``   readers for the warehouse tables and the raw feeds
* ``functions`` column expressions shared by several jobs
* ``operators`` DataFrame-to-DataFrame jobs, one concern per module
* ``ml``        model training, evaluation and scoring
* ``streaming`` Structured Streaming versions of the recurring jobs
* ``plans``     end-to-end jobs that read a warehouse folder and return a result
"""

__version__ = "0.1.0"

"""crossrate: cross-country film-rating analytics on Spark.

The library answers one question at any scale: how do reviewers from
country A rate films from country B?  It turns stored crawl pages into a
film catalogue and review facts, resolves free-text country names to
codes, aggregates the country-pair matrix into per-country profiles and
derives the tables a world-map front end shows.

Sub-packages:

* ``sources``   -- readers and writers (CSV exports, profile JSON, tables)
* ``functions`` -- column expressions for the site's text formats
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs built from the operators
* ``streaming`` -- Structured Streaming variants of the jobs
"""

__version__ = "0.1.0"

"""cadenza: a Spark-native playlist analytics and content-based music recommender.

The package turns playlist dumps, audio-analysis records and a sentiment
lexicon into a 27-feature vector per catalogue track, and answers catalogue
searches and "tracks like these" requests for whole tables or streams of
requests with the DataFrame and Structured Streaming APIs.

Subpackages:

* ``sources``   -- reading and writing tables, the vector snapshot.
* ``functions`` -- column expressions (ids, scaling, one-hot, JSON codecs).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- end-to-end jobs over a folder of tables.
* ``streaming`` -- the same jobs as restartable Structured Streaming queries.

``python -m cadenza JOB DATA_DIR OUTPUT`` runs one job from a shell.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

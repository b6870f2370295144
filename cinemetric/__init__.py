"""cinemetric: rating analytics and movie recommendation on Apache Spark.

Every public function takes and returns Spark DataFrames (or writes them to a
store), so the work is planned by Catalyst and executed by the cluster.  Sub
packages:

* ``sources``   - declared-schema readers, delivered text-file parsing, the store
* ``functions`` - reusable column expressions (trimming, number checks, vectors)
* ``operators`` - statistics, catalog, ranking, similarity, model, content, search
* ``plans``     - end-to-end jobs that publish tables (ingest, statistics, offline)
* ``streaming`` - Structured Streaming jobs over the live rating feed
"""

GENRES = (
    # The twenty standard genre names that the leaderboards and the
    # substring genre match use, in their published order.
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary",
    "Drama", "Family", "Fantasy", "Foreign", "History", "Horror", "Music",
    "Mystery", "Romance", "Science", "Tv", "Thriller", "War", "Western",
)

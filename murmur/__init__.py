"""murmur: comment analytics on Spark.

Turns saved comment-API response pages into deduplicated, numbered comment
tables, scores comment sentiment with a pluggable model, profiles and cleans
scored archives, and reports label shares, keywords and regional breakdowns.

Layout:

* ``functions``  - column expressions (text normalisation, tokens, score
  parsing, payload decoding).
* ``sources``    - readers and writers for the tables, CSV exports and saved
  response files.
* ``operators``  - lazy DataFrame-to-DataFrame transforms.
* ``plans``      - end-to-end jobs over a folder of tables.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

"""hoaxtrail: track how fact-checked claims spread through social posts, on Spark.

The library is a set of DataFrame and Column operators:

* ``sources``   read and write the tables and message feeds (Parquet, text,
                Kafka by option) and pull claims out of stored HTML pages;
* ``functions`` Column expressions for post fields, words, dates and URLs;
* ``operators`` DataFrame-to-DataFrame steps: validate and flatten posts,
                search them, match them to claims, measure the spread;
* ``streaming`` Structured Streaming jobs that keep the post tables current;
* ``plans``     ready-made jobs of ``(spark, tables_dir)`` that read the raw
                tables and return one result DataFrame each.
"""

__version__ = "0.1.0"

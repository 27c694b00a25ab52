"""Review polarity mining on Spark DataFrames.

The package turns raw review exports into polarity lexicons, features, a
linear SVM and scored comments:

* ``sources``    readers and writers for the export formats and tables;
* ``functions``  row-local column expressions (cleaning, tokens, stems,
  emoticons, split hashing) that stay inside the JVM;
* ``operators``  DataFrame-to-DataFrame steps (resources, corpus analysis,
  lexicons, vocabulary, features, model, metrics, summaries);
* ``plans``      end-to-end jobs over a folder of tables;
* ``streaming``  Structured Streaming jobs for arriving comments and reviews.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

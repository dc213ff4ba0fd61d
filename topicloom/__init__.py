"""topicloom: a Spark-native engine that sorts news articles into topics.

The package turns landed feed payloads into a deduplicated article store,
cleans and lemmatises the text, maps publisher rubrics onto one taxonomy,
profiles the vocabulary, builds TF-IDF and word-vector features, trains and
compares classifiers, and answers "newest articles confidently about topic X".

Layout:
    functions/  Column -> Column scalars (cleaning, dates, HTML, formatting)
    operators/  DataFrame -> DataFrame building blocks (labels, vocab, splits,
                features, scoring, metrics, search, ingest)
    sources/    table scans, XML feed extraction, CSV/JSON/model stores
    plans/      whole jobs over a data folder: fn(spark, data_dir) -> DataFrame
    streaming/  Structured Streaming versions of ingest, feed state, search
"""

__version__ = "0.1.0"

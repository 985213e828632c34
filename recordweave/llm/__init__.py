"""Preparing text corpora for language-model training: duplicates, boilerplate, licences, quality, mixing,
sharding, token counts and packing, each as a Spark job over a table of documents."""

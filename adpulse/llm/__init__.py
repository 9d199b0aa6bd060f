"""Preparing text for language-model training: extraction, deduplication, quality,
mixing, token files, packing, search and chat formatting, each as Spark jobs."""

"""Text-corpus operators for preparing language-model training data.

Each module holds one operator over DataFrames of documents or pages: it takes
the columns it needs by name, keeps every row, and runs its work in Spark tasks
whose memory does not grow with the input. ``logscope.llm.queries`` applies
them to a dataset folder.
"""

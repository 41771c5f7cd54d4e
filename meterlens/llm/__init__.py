"""Jobs that turn raw documents and embeddings into training data.

Every job takes DataFrames (or a session and the folder that holds the tables) and returns a
DataFrame. Executors import these modules, so install the package on them or ship it with
``--py-files``.
"""

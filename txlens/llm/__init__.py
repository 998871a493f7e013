"""Operations that prepare text corpora for training language models.

Each module holds one operation over DataFrames; ``queries`` applies them to
the stored tables with production parameters.
"""

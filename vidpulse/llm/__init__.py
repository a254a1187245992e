"""Operations that turn a raw text corpus into training data.

Nothing outside this package imports it; it uses the library's session and graph
helpers. Every operator takes and returns DataFrames and reads only the columns it
names, so further columns of any name do no harm.
"""

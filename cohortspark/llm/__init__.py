"""Text corpus preprocessing for language model training.

The operators take and return DataFrames. A document table has an integer ``doc_id`` and a
string ``text``, and may have any other columns. All operators follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Rows with the same id and text are one document, and each row gets that document's result.
  Rows that share only the id, or have a null id, are separate documents.
- "Earlier" means a smaller id. Null ids sort last, and a hash of the text breaks ties.
- Other columns pass through, except that an output column overwrites one with the same name.
- Offsets are 0-based, half-open and counted in code points of the input text.
"""

from pyspark import cloudpickle

import cohortspark

# Pickle this package's functions by value so they are shipped with their tasks. Executors need
# NumPy, pandas, Arrow and xxhash, but do not need this package installed.
cloudpickle.register_pickle_by_value(cohortspark)

"""intentarena: compare language models on intent classification with Spark.

The library turns raw model-call logs (streamed server-sent-event bodies),
stored prediction files and cost reports into per-call predictions, exact
per-call costs, per-model cost statistics and quality scores (confusion
matrices, accuracy, macro precision / recall / F1). It also plans and runs
batch inference over DataFrames through a caller-supplied backend.

Every transformation is a DataFrame-to-DataFrame function built from Spark's
built-in expressions; the only Python stage is the model call itself.
"""

from intentarena.session import configure, get_session

# Part of the key of stored intermediate results: bump when what they hold changes.
__version__ = "0.1.1"

__all__ = ["__version__", "configure", "get_session"]

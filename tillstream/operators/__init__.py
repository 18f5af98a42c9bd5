"""DataFrame transformations, independent of sources and sinks.

Any key may be heavily skewed, e.g. by a bot, a best seller or a message duplicated a million times.
Operators therefore aggregate before shuffling, salt hot join keys, and sort a hot key's rows only
within time slices.

Operators that reuse a result or iterate materialize it under ``spark.checkpoint.dir``. These
trigger Spark jobs when called; all others are lazy and only build a query plan.
"""

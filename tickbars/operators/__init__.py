"""DataFrame transforms: candles, feed normalisation, record codecs, log semantics."""

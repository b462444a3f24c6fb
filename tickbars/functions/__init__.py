"""Column expressions: time conversions and wire-trade JSON codecs."""

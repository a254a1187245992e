"""Column expressions: the message codec, zone-free time arithmetic, CSV fields."""

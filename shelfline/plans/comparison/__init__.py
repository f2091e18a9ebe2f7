"""Jobs that compare prices and assortments across shops."""

"""DataFrame -> DataFrame operators over sensor readings."""

"""Column functions: text, numbers, ratios, time zones and report labels."""

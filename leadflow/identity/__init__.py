"""Entity resolution: match records that refer to the same person or company but have different keys."""

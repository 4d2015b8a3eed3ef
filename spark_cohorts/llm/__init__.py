"""Operations that prepare training text: filtering, deduplication, tokenization and packing."""

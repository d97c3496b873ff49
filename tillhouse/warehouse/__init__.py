"""Create, load, audit and maintain the persisted star schema."""

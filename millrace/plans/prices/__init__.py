"""Asset price jobs: one-minute history, live quotes, and the models that combine them."""

"""The public feed: all incidents of registered organisations, in pages of five."""

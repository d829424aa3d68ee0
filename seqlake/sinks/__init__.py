"""Jobs with side effects: archiving, restoring and updating persisted tables."""

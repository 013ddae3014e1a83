"""Session jobs: persisted state, visits, retention and client addresses."""

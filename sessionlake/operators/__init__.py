"""DataFrame operators: cleaning, sessions, conforming, reports and checks."""

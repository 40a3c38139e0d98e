"""Models and jobs: staging, the star schema, warehouse builds, windowed
reports and the analytical questions."""

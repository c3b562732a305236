"""Training settings for the character-level networks."""

from dataclasses import dataclass

MIN_WORKERS = 8
LINES_PER_WORKER = 25


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. None depend on the cluster, so any cluster gives the same model.

    - ``max_gradient``: the norm to which gradients are clipped. Without clipping, one worker's
      exploding gradient can destabilize a wide recurrent network.
    - ``epsilon``: Adam's epsilon, which damps the update for gradients below it. If it is tiny, all
      weights of a wide LSTM move by the full learning rate at once, and its gates saturate.
    - ``workers``: the number of tasks each batch is sharded across. Defaults to one per 25 lines
      and at least eight, so a larger batch uses more of the cluster.
    - ``sync_every``: the number of steps per round, after which the workers' models are averaged.
    - ``change_bits``: the precision, 16 or 32 bits, of the deltas that workers send. The state
      they are applied to is always 32-bit.
    - ``commit_every``: the number of rounds between checkpoints, if checkpointing is enabled.
    """

    body: str
    hidden: int
    optimizer: str
    rate: float
    batch_size: int
    steps: int = 10_000
    seed: int = 0
    max_gradient: float | None = None
    epsilon: float = 1e-8
    workers: int | None = None
    sync_every: int = 20
    change_bits: int = 32
    commit_every: int = 10

    def __post_init__(self) -> None:
        counts = (
            self.hidden,
            self.batch_size,
            self.n_workers,
            self.sync_every,
            self.commit_every,
        )
        if min(counts) < 1 or self.steps < 0 or self.change_bits not in (16, 32):
            raise ValueError(f"cannot train with {self}")

    @property
    def n_workers(self) -> int:
        """The number of workers, capped so that each gets at least one line of every batch."""
        default_workers = max(MIN_WORKERS, self.batch_size // LINES_PER_WORKER)
        return min(
            self.batch_size, default_workers if self.workers is None else self.workers
        )


DEFAULT_SETTINGS = {
    "mlp": TrainingSettings(
        "mlp", 1000, "adam", rate=0.01, batch_size=150, change_bits=16
    ),
    "rnn": TrainingSettings(
        "rnn", 1000, "adagrad", rate=0.02, batch_size=100, max_gradient=1
    ),
    "skip_rnn": TrainingSettings(
        "skip_rnn", 200, "adagrad", rate=0.01, batch_size=200, max_gradient=5
    ),
    "lstm": TrainingSettings(
        "lstm",
        800,
        "adam",
        rate=0.01,
        batch_size=150,
        max_gradient=1,
        epsilon=0.01,
        change_bits=16,
    ),
}

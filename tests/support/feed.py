"""Topic harness for streaming job tests."""

from itertools import count

from ledgertide.sources.folders import Location
from ledgertide.sources.layouts import MESSAGES
from ledgertide.sources.topics import FolderTopic
from ledgertide.streaming.runtime import Subscription
from tests.support.rows import Txn, make_df


class TopicHarness:
    """A file-backed topic with one subscription. Raw bytes are sent unchanged to simulate invalid payloads."""

    def __init__(self, folder: Location):
        self.topic = FolderTopic(folder / "topic")
        self.subscription = Subscription(self.topic, folder / "checkpoint")
        self._ids = count(1)

    def send(self, *messages: Txn | bytes) -> None:
        rows = [
            (
                Txn(message_id=msg_id).as_message(m)
                if isinstance(m, bytes)
                else m._replace(message_id=msg_id).as_message()
            )
            for m, msg_id in zip(messages, self._ids, strict=False)
        ]
        staging_dir = self.topic.draft_folder()
        MESSAGES.write(
            make_df(staging_dir.spark, rows, MESSAGES.columns).coalesce(1), staging_dir
        )
        self.topic.add_segment(staging_dir)

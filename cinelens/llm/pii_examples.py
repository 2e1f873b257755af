"""A small labelled table of personal data in running text, to train the tagger.

All names, addresses and numbers are made up. ``{kind:text}`` marks a span.
The examples cover forms that fixed patterns miss: spelled-out addresses,
stray marks inside numbers, and numbers without a country code; and numbers
that are no personal data.
"""

EXAMPLES = [
    "write to {email:anna.berg at example dot org} for details",
    "mail {email:j.diaz (at) example.com} or call before noon",
    "contact {email:sales[at]shop.example.net} today",
    "reach me on {email:tom.42 @ mail3.example.com} any time",
    "his address {email:lee_07 [at] post.example.org} is old",
    "ask {email:info (at) example (dot) com} about the order",
    "write {email:mia.55@mail4 .example.com} soon",
    "mail {email:kim [ at ] example [ dot ] net} with your questions",
    "try {email:ole.berg at post.example.org} on weekdays",
    "{email:nina at example dot com} knows more",
    "she looked at example.com for shoes",
    "prices at shop.example.net are lower",
    "call {phone:(017) 555-7713} after six",
    "my number is {phone:555-201-3344} at work",
    "phone {phone:+1*** (974)%%% 555-3436} for help",
    "ring {phone:+1!! (243)!! 555-5526} now",
    "dial {phone:+1### (487)$$$ 555-7209} and wait",
    "tel {phone:+1 | (132) | 555-1352} of the office",
    "fax {phone:(020) 7946 0018} if you must",
    "the desk on {phone:974.555.3436} is open",
    "text {phone:+44&&& 20&&& 7946&&& 0018} first",
    "paid with {card:4845 . 1681 . 1440 . 7329} last week",
    "card {card:4929.3483.8514.6306} was declined",
    "the card {card:4845*** 1681%%% 1440%%% 7329} expired",
    "use {card:5105 / 1051 / 0510 / 5100} to pay",
    "server {ip:97 . 51 . 17 . 173} went down",
    "from {ip:161.17.88 .162} at night",
    "host {ip:10[.]20[.]30[.]40} is blocked",
    "address {ip:129 .38 .82 .176} was seen",
    "released in version 3 of the license",
    "see section 4.2.1 and page 117 for more",
    "in 1998 and 2004 the price rose by 12.5 percent",
    "about 1,250,000 people live in 14 towns",
    "meet at 10:30 on 2021-04-17 in room 204",
    "the score was 3 - 2 after 90 minutes",
    "chapters 1 2 3 4 5 6 7 8 are short",
    "token = 9f86d081884c7d65 was revoked",
    "key 3a7bd3e2360a3d29eea436fcfb7e44c735d117c4 is stored",
    "follow @example and @other for news",
    "sold at 5 @ 10 each",
    "look at the dot on page 9",
    "order 20450017 shipped in 3 boxes",
    "temperatures of 12 14 17 and 21 degrees",
    "isbn 978 - 3 - 16 - 148410 - 0 is a book",
    "build 10.0.19045 of the system",
    "add 250 g of flour and 3 eggs at room heat",
    "about 60 % of 1200 visits came from 12 pages",
    "word 12 | 15 | 19 | 22 | total 68",
]
